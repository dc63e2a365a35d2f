"""Tests for CSV parsing. The malformed values are synthetic test data."""

import csv
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from snaplake.functions.days import (
    load_folder_day,
    load_folder_name,
    load_folder_column,
)
from snaplake.functions.parsing import parse_csv_fields, infer_type, parse_as
from tests.support import assert_rows_equal, make_df

PARSE_CASES = {
    IntegerType(): {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    | dict.fromkeys(["2147483648", "7.0", " 7", "7\n", "1e3", "٣", "NA"]),
    DoubleType(): {"1.50": 1.5, "-3": -3.0}
    | dict.fromkeys(["1,5", "1.", ".5", "1e3", "NaN", "Infinity", "1.5d"]),
    TimestampNTZType(): {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    | dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-5",
            "2024-01-05T10:00:00",
            "2024-01-05 24:00:00",
            "0000-01-01",
            "2024",
        ]
    ),
}


@pytest.mark.parametrize("data_type", PARSE_CASES, ids=str)
def test_parse_as_requires_exact_format(spark, data_type):
    text_df = make_df(
        spark, [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    assert_rows_equal(
        text_df.select("text", parse_as(F.col("text"), data_type)),
        PARSE_CASES[data_type].items(),
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = {
        "small": (["1", "-2", None], "int"),
        "large": (["1", "2147483648"], "bigint"),
        "too large": (["1", "9223372036854775808"], "double"),
        "fraction": (["1", "2.5"], "double"),
        "dates": (["2024-01-01", "2024-01-01 10:00:00"], "timestamp"),
        "one marker": (["1", "2", "NA"], "string"),
        "mixed": (["1", "2024-01-01"], "string"),
        "no values": ([None], "string"),
    }
    values_df = make_df(
        spark,
        [(n, v) for n, (texts, _) in cases.items() for v in texts],
        "name string, text string",
    )
    assert_rows_equal(
        values_df.groupBy("name").agg(infer_type(F.col("text"))),
        [(n, t) for n, (_, t) in cases.items()],
    )


def test_parse_csv_fields_matches_stdlib_csv_reader(spark):
    rng = Random(0)
    fields = [
        "",
        "a",
        " b ",
        '""',
        '"c,d"',
        '"e""f"',
        '""""',
        "g\\",
        '"h\\"',
        "管",
        '"' + "long, " * 5000 + '"',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(100)]
    parsed_df = make_df(spark, [(line,) for line in lines], "line string").select(
        "line", parse_csv_fields(F.col("line"))
    )
    assert_rows_equal(parsed_df, zip(lines, csv.reader(lines)))


def test_folder_names_round_trip(spark):
    days = [date(2020, 5, 20), date(2024, 2, 1)]
    folder_names_df = make_df(spark, [(day,) for day in days], "day date").select(
        load_folder_column(F.col("day")).alias("name")
    )
    assert_rows_equal(folder_names_df, [(load_folder_name(day),) for day in days])
    assert [load_folder_day(load_folder_name(day)) for day in days] == days
    assert load_folder_day("carga") is load_folder_day("carga_31022024") is None
    assert load_folder_name(days[0]) == "carga_20052020"
