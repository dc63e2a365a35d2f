import base64
import bz2
import gzip
import hashlib
import html
import io
import json
import lzma
import random
import re
import time
import tracemalloc
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.llm import decoding, queries, secret_scan
from snaplake.llm.decoding import Decoded
from snaplake.llm.secret_scan import (
    PLACEHOLDER,
    Finding,
    find_secrets,
    redact_secrets,
    redact_text,
)
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import assert_rows_equal, make_df

# All credentials in this file are fake test values.
PASSWORD_ASSIGNMENT = "password = 'not-a-real-one"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_STRING = "0123456789abcdef" * 2


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def find_plaintext_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
    "short",
    "AKIA",
    "ABCDEF123456",
    HEX_STRING[:16],
    "😀",
    "%41",
    "\n",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plaintext_findings_match_reference_patterns_and_are_redacted(text):
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.layers
    ] == find_plaintext_spans(text)
    assert find_secrets(redact_text(text)) == []


@pytest.mark.parametrize(
    ("wrapped", "layers"),
    [
        (quote(PASSWORD_ASSIGNMENT), "url"),
        (quote(quote(PASSWORD_ASSIGNMENT)), "url>url"),
        (
            "".join(f"\\u{ord(character):04x}" for character in PASSWORD_ASSIGNMENT),
            "unicode",
        ),
        (
            "".join(f"&#{ord(character)};" for character in PASSWORD_ASSIGNMENT),
            "unicode",
        ),
        (PASSWORD_ASSIGNMENT.replace("ss", "ｓ\u200bs"), "unicode"),
        (b64(PASSWORD_ASSIGNMENT), "base64"),
        (b64(b64(b64(PASSWORD_ASSIGNMENT))), "base64>base64>base64"),
        (
            b64(gzip.compress(PASSWORD_ASSIGNMENT.encode(), mtime=0)),
            "base64>compressed",
        ),
        (b64(bz2.compress(PASSWORD_ASSIGNMENT.encode())), "base64>compressed"),
        (
            b64(lzma.compress(zlib.compress(quote(PASSWORD_ASSIGNMENT).encode()))),
            "base64>compressed>compressed>url",
        ),
        (
            "".join(f"%{byte:02X}" for byte in b64(PASSWORD_ASSIGNMENT).encode()),
            "url>base64",
        ),
        (quote_plus(PASSWORD_ASSIGNMENT), "url"),
        (html.escape(PASSWORD_ASSIGNMENT.replace("'", '"')), "unicode"),
        (
            b64(
                zstandard.compress(
                    f"{generate_text(0, 200)} {PASSWORD_ASSIGNMENT}".encode()
                )
            ),
            "base64>compressed",
        ),
        (quote(gzip.compress(PASSWORD_ASSIGNMENT.encode(), mtime=0)), "url>compressed"),
        (
            "".join(
                f"\\x{byte:02x}" for byte in zlib.compress(PASSWORD_ASSIGNMENT.encode())
            ),
            "unicode>compressed",
        ),
        (
            b64(
                gzip.compress(b"password = ", mtime=0)
                + gzip.compress(b"not-a-real-one", mtime=0)
            ),
            "base64>compressed",
        ),
    ],
)
def test_encoded_secret_maps_to_span_in_original_text(wrapped, layers):
    prefix = "é 😀 50%25 said: "
    assert find_secrets(f"{prefix}{wrapped} !") == [
        Finding("assign", len(prefix), len(prefix + wrapped), layers)
    ]


@pytest.mark.parametrize(
    "encode", [b64, lambda text: base64.encodebytes(text.encode()).decode()]
)
@pytest.mark.parametrize("prefix", ["", "x", "path/"])
def test_span_inside_base64_covers_only_the_secret(encode, prefix):
    text = prefix + encode(f"{'. ' * 75}{FAKE_ACCESS_KEY}{'. ' * 50}")
    ((kind, start, end, _),) = find_secrets(text)
    assert kind == "access"
    assert base64.b64decode(text[start:end] + "=") == FAKE_ACCESS_KEY.encode()


def test_detects_utf16_secret_inside_base64():
    assert [
        finding.kind
        for finding in find_secrets(b64(FAKE_ACCESS_KEY.encode("utf-16-le")))
    ] == ["access"]


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, zstandard.compress])
def test_scans_both_ends_of_large_stream_in_bounded_memory(compress):
    padding = b" " * 100_000_000
    clean_payload = b64(compress(padding))
    secret_payload = b64(
        compress(PASSWORD_ASSIGNMENT.encode() + padding + FAKE_ACCESS_KEY.encode())
    )
    tracemalloc.start()
    findings = find_secrets(f"{secret_payload} and {clean_payload}")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert findings == [
        Finding(kind, 0, len(secret_payload), "base64>compressed")
        for kind in ("assign", "access")
    ]
    assert peak_bytes < 70_000_000


ENCODERS = {
    "url": lambda data: quote(data).encode(),
    "unicode": lambda data: "".join(f"\\x{byte:02x}" for byte in data).encode(),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
}


@pytest.mark.parametrize("seed", range(60))
def test_windowed_scan_matches_unwindowed_scan_for_nested_encodings(monkeypatch, seed):
    rng = random.Random(seed)
    data = f"{generate_text(seed, rng.randrange(1500))} {FAKE_ACCESS_KEY} {generate_text(-seed, rng.randrange(500))}".encode()
    for encoding in [*rng.choices(list(ENCODERS), k=3), "gzip"]:
        data = b". " * rng.randrange(3000) + ENCODERS[encoding](data) + b" ."
    unwindowed_findings = find_secrets(b64(data))
    monkeypatch.setattr(decoding, "_WINDOW", 4000)
    monkeypatch.setattr(decoding, "_OVERLAP", 1500)
    assert [finding[:3] for finding in find_secrets(b64(data))] == [
        finding[:3] for finding in unwindowed_findings
    ]
    assert "access" in [finding.kind for finding in unwindowed_findings]


def test_scans_many_base64_secrets_and_deeply_nested_escapes_in_linear_time():
    start_time = time.process_time()
    assert (
        len(
            find_secrets(
                base64.encodebytes(f"{FAKE_ACCESS_KEY} and ".encode() * 60_000).decode()
            )
        )
        == 60_000
    )
    assert [
        finding.layers
        for finding in find_secrets(f"%{'25' * 100_000} &{'amp;' * 100_000}")
    ] == [""]
    assert [
        finding.kind
        for finding in find_secrets(f"&{'amp;' * 1000}#65;{FAKE_ACCESS_KEY[1:]}")
    ] == ["access"]
    assert time.process_time() - start_time < 15


def test_nested_escape_decoding_cost_is_limited_to_affected_line():
    text = f"{generate_text(0, 50_000)}\n&{'amp;' * 200} {chr(92) * 5000}'\n{generate_text(1, 50)}"
    assert find_secrets(text) == []


def test_detects_compressed_streams_at_any_offset():
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("notes.txt", generate_text(0, 100))
        zip_file.writestr("keys.txt", f"{generate_text(1, 100)} {FAKE_ACCESS_KEY}")
    stream = gzip.compress(f"{FAKE_ACCESS_KEY} {generate_text(2, 1000)}".encode())
    for text in (
        b64(zip_buffer.getvalue()),
        f"files/a/b{b64(stream)}",
        b64(stream[:-50]),
        b64(stream[:-8] + bytes(8)),
    ):
        assert {(finding.kind, finding.layers) for finding in find_secrets(text)} == {
            ("access", "base64>compressed")
        }


COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
    b"PK\x03\x04".__add__,
]
# Synthetic compressed streams, truncated and followed by random bytes.
CORRUPT_PAYLOADS = st.builds(
    lambda compress, length, noise: compress(f"{FAKE_ACCESS_KEY} ".encode() * 9)[
        :length
    ]
    + noise,
    st.sampled_from(COMPRESSORS),
    st.integers(0, 120),
    st.binary(max_size=20),
)


@settings(deadline=None)
@given(
    st.lists(CORRUPT_PAYLOADS, max_size=4).map(b"".join),
    st.sampled_from([b64, quote, repr]),
)
def test_corrupt_streams_yield_spans_within_bounds(data, encode):
    text = encode(data)
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in find_secrets(text)
    )
    assert find_secrets(redact_text(text)) == []


def test_decodes_base64_across_escaped_and_partially_escaped_lines():
    encoded = base64.encodebytes(
        f"{'. ' * 25}{FAKE_ACCESS_KEY}{'. ' * 50}".encode()
    ).decode()
    for text in (
        json.dumps(encoded),
        encoded[:80] + f"%{ord(encoded[80]):02X}" + encoded[81:],
    ):
        assert [finding.kind for finding in find_secrets(text)] == ["access"]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text):
        yield "reversed", Decoded(
            text[::-1], lambda start, end: (len(text) - end, len(text) - start)
        )

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)
    assert find_secrets(f"x {FAKE_ACCESS_KEY[::-1]}") == [
        Finding("access", 2, 22, "reversed")
    ]


def test_clean_and_malformed_input_is_unchanged():
    corrupt_payload = b64(
        gzip.compress(generate_text(0, 50).encode())[:12] + b"\xff" * 30
    )
    for text in (
        generate_text(1, 50_000),
        b64(generate_text(2, 300)),
        corrupt_payload,
        "100% \\u12 &#99999999; \\UFFFFFFFF",
        "",
        None,
    ):
        assert redact_text(text) == text
    assert find_secrets("so x^2 + x^3, BZh and R&amp;D " * 5000) == []


def test_redaction_preserves_all_rows_and_columns(spark):
    docs_df = make_documents_df(
        spark, [f"a token={HEX_STRING}, b {b64(FAKE_ACCESS_KEY)}", None, "", "clean"]
    ).withColumn("found", F.lit(1))
    redacted_df = redact_secrets(docs_df.union(docs_df))
    expected = [
        (0, f"a {PLACEHOLDER}, b {PLACEHOLDER}", 1),
        (1, None, 1),
        (2, "", 1),
        (3, "clean", 1),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "found"), expected * 2)
    assert redact_secrets(make_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_secret_report_hashes_plaintext_spans_and_lists_all_findings(spark, tmp_path):
    texts = [
        None,
        f"{HEX_STRING} secret:{FAKE_ACCESS_KEY} 😀 {b64(PASSWORD_ASSIGNMENT)}",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    plaintext_spans = "hex:0:32,assign:33:60,access:40:60"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in ("", plaintext_spans)
    ]
    expected = [
        (0, 0, 0, 0, digests[0], "", 0),
        (1, 1, 1, 1, digests[1], f"{plaintext_spans},assign:63:99", 1),
    ]
    assert_rows_equal(queries.secret_report(spark, str(tmp_path)), expected)
