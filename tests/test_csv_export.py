"""Tests for exporting the lake as CSV extracts. All edge-case values here are synthetic."""

import math
import re
import struct
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from snaplake.cli import main
from snaplake.functions.formatting import format_csv_line, format_plain_decimal
from snaplake.functions.parsing import parse_csv_fields, split_fields
from snaplake.plans.csv_export import export_csv_extracts, export_extracts
from snaplake.plans.loading import import_history, reload_day
from snaplake.schemas import BILLS, QUOTES, SOURCES
from snaplake.sources.staging import read_staged_days, stage_day
from tests.support import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    at,
    make_bill,
    read_all_files,
    make_df,
    local_path,
    quote,
    collect_records,
    settings,
    write_archive,
)


def to_exported_value(value):
    if isinstance(value, str):
        return re.sub("[\r\n]", " ", value) or None
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    return value.replace(microsecond=0) if isinstance(value, datetime) else value


def test_export_produces_expected_csv_lines(spark, tmp_path):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 1, 999_999)
    quotes = [
        *[
            quote(
                " ta-1 ",
                supplier='3" pipe, bent',
                quote_date=dst_gap_time,
                annual_usage=-5,
                cost=1e-5,
            )
        ]
        * 2,
        quote("a\\b", DAY_2, supplier="管\r\n#", bracket_pricing="NA", cost=1.25e8),
        quote(None, DAY_2, supplier="", quote_date=None, quantity=None, cost=math.nan),
    ]
    header_like_row = make_bill(None) | {name: name for name in BILLS.columns}
    assert_rows_equal(
        export_csv_extracts(
            spark,
            write_archive(
                tmp_path, price_quote=quotes, bill_of_materials=[header_like_row]
            ),
        ),
        [
            *[
                (
                    QUOTES.name,
                    DAY_1,
                    r' ta-1 ,"3\" pipe, bent",2023-03-12 02:30:01,-5,,,1,0.000010',
                )
            ]
            * 2,
            (
                QUOTES.name,
                DAY_2,
                r'"a\\b",管  #,2023-01-01 00:00:00,,,NA,1,125000000.0',
            ),
            (QUOTES.name, DAY_2, ",,,,,,,"),
            (BILLS.name, DAY_1, ",".join(f'"{name}"' for name in BILLS.columns)),
        ],
    )


def test_finite_doubles_round_trip_without_scientific_notation(spark):
    rng = Random(0)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers += [rng.random() * 10.0 ** rng.randint(-5, 20) for _ in range(1000)]
    numbers += [
        0.0,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        1e7,
        -1e-3,
        9.999e-4,
        12345678.0,
        math.inf,
        -math.inf,
    ]
    formatted_rows = (
        make_df(spark, zip(numbers), "number double")
        .select("number", format_plain_decimal(F.col("number")))
        .collect()
    )
    for number, text in formatted_rows:
        if math.isfinite(number):
            assert (
                re.fullmatch(r"-?\d+\.\d+", text) and float(text).hex() == number.hex()
            )
        else:
            assert text is None


def test_strings_round_trip_through_field_parsers_and_spark_csv_reader(spark, tmp_path):
    rng = Random(1)
    rows = [
        tuple("".join(rng.choices('\\\\"",a é', k=rng.randint(1, 6))) for _ in "xyz")
        for _ in range(3000)
    ]
    input_df = make_df(spark, rows, "x string, y string, z string")
    lines_df = input_df.select(format_csv_line(input_df.schema).alias("line"))
    assert_rows_equal(lines_df.select(parse_csv_fields(F.col("line"))), zip(rows))
    assert sorted(
        tuple(split_fields(line)) for (line,) in lines_df.collect()
    ) == sorted(rows)
    lines_df.write.text(str(tmp_path / "lines"))
    assert_rows_equal(spark.read.csv(str(tmp_path / "lines"), input_df.schema), rows)


def test_exported_days_round_trip_through_staging(
    spark, lake, odd_archive, tmp_path, monkeypatch
):
    import_history(lake, odd_archive)
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    main(["export", lake.root, str(tmp_path)])
    for source in SOURCES:
        for day in lake.days(source):
            stage_day(spark, str(tmp_path), source, day)
        expected = [
            (
                f"carga_{row['ingest_date']:%d%m%Y}",
                *[to_exported_value(row[name]) for name in source.columns],
            )
            for row in collect_records(lake.history(source))
        ]
        assert_rows_equal(read_staged_days(spark, str(tmp_path), source), expected)


def test_every_part_file_starts_with_header(spark, lake, tmp_path):
    quotes = [quote(f"TA-{i**7}") for i in range(3000)]
    import_history(
        lake, write_archive(tmp_path / "archive", parts=3, price_quote=quotes)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.maxRecordsPerFile": "100",
        },
    ):
        (export_dir,) = export_extracts(lake, str(tmp_path))
    lines_per_file = [
        path.read_text().splitlines() for path in local_path(export_dir).glob("part-*")
    ]
    assert [lines[:1] for lines in lines_per_file] == [[",".join(QUOTES.columns)]] * 3
    assert sum(map(len, lines_per_file)) == 3003


def test_rerun_completes_interrupted_export_without_overwriting(spark, lake, tmp_path):
    import_history(
        lake,
        write_archive(
            tmp_path / "archive", price_quote=[quote("a"), quote("b", DAY_2)]
        ),
    )
    complete_dir, incomplete_dir = map(local_path, export_extracts(lake, str(tmp_path)))
    files_before = read_all_files(complete_dir)
    (incomplete_dir / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="not finished"):
        stage_day(spark, str(tmp_path), QUOTES, DAY_2)
    assert export_csv_extracts(spark, lake.root, str(tmp_path)).count() == 2
    reload_day(
        lake, QUOTES, make_df(spark, [quote("c")], QUOTES.schema), DAY_1, at(DAY_2)
    )
    with pytest.raises(FileExistsError):
        export_extracts(lake, str(tmp_path), days=[DAY_1])
    assert read_all_files(complete_dir) == files_before
