"""Synthetic text generators and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from snaplake.duckdb_sql import find_sql
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne su ta ri po an el ur sh th ie ña çu".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic words, 12 per line. Texts with different seeds have no passage in common."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 3
) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(parts)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def load_corpus_sql(folder: str, query_name: str) -> str:
    """Return the named SQL query, wrapped to read the corpus tables from `folder`."""
    ctes = ", ".join(
        f"{table} AS (FROM '{folder}/{table}.parquet')"
        for table in ("documents", "benchmark")
    )
    return f"WITH {ctes} FROM ({find_sql(query_name)})"
