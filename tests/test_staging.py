"""Tests for converting CSV extracts to Parquet. The malformed lines are synthetic test data."""

import bz2
import gzip
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import Observation

from snaplake.plans.loading import load_staged
from snaplake.schemas import COMPONENTS, QUOTES
from snaplake.sources.extracts import Extract
from snaplake.sources.files import FileSystem
from snaplake.sources.staging import (
    convert_extract,
    profile_staged,
    read_staged,
    read_staged_days,
    stage_day,
)
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_rows_equal,
    get_bytes_read,
    read_all_files,
    write_landing_file,
    local_path,
    get_physical_plan,
    collect_records,
    settings,
)

CSV_HEADER = ",".join(QUOTES.columns)
CSV_LINE = "TA-1,S-1,2023-01-05,0,0,Yes,1,2.5"


def test_stage_day_maps_columns_to_declared_schema_by_header_name(spark, tmp_path):
    write_landing_file(
        tmp_path,
        DAY_1,
        "price_quote.csv",
        "cost,extra,tube_assembly_id,quantity,cost,Supplier,quote_date",
        '2.5,x," TA,1 ",3,9,S-1,2023-01-05 10:00:00',
        '"1,5",x,NA,7.5,9,S-1,2023-02-30,surplus',
        "",
        "   ",
        "4",
        "4",
        '"",,#2',
    )
    staged_df = read_staged(spark, stage_day(spark, str(tmp_path), QUOTES, DAY_1))
    assert staged_df.schema == QUOTES.schema
    assert_rows_equal(
        staged_df.select(
            "tube_assembly_id", "supplier", "quote_date", "quantity", "cost"
        ),
        [
            (" TA,1 ", None, datetime(2023, 1, 5, 10), 3, 2.5),
            ("NA", None, None, None, None),
            (None, None, None, None, 4.0),
            (None, None, None, None, 4.0),
            ("#2", None, None, None, None),
        ],
    )


def test_stage_day_writes_one_folder_per_day_and_never_overwrites(spark, tmp_path):
    write_landing_file(tmp_path, DAY_2, "price_quote.csv", CSV_HEADER, CSV_LINE)
    write_landing_file(
        tmp_path, DAY_3, "price_quote.csv", CSV_HEADER, CSV_LINE, CSV_LINE
    )
    for day in (DAY_2, DAY_3):
        stage_day(spark, str(tmp_path), QUOTES, day)
    files_before = read_all_files(tmp_path / "staging")
    with pytest.raises(FileExistsError):
        stage_day(spark, str(tmp_path), QUOTES, DAY_2)
    assert read_all_files(tmp_path / "staging") == files_before
    counts_df = (
        read_staged_days(spark, str(tmp_path), QUOTES).groupBy("load_folder").count()
    )
    assert_rows_equal(counts_df, [("carga_31012024", 1), ("carga_01022024", 2)])


def test_stage_day_combines_all_extracts_for_the_day(spark, tmp_path):
    write_landing_file(tmp_path, DAY_1, "price_quote.csv", CSV_HEADER, CSV_LINE)
    late_file = write_landing_file(tmp_path, DAY_1, "price_quote.late.csv.gz")
    late_file.write_bytes(
        gzip.compress("﻿cost,tube_assembly_id\r\n9,TA-2\r\n".encode())
    )
    write_landing_file(tmp_path, DAY_1, "price_quote_old.csv", CSV_HEADER, CSV_LINE)
    staged_df = read_staged(spark, stage_day(spark, str(tmp_path), QUOTES, DAY_1))
    assert_rows_equal(
        staged_df.select("tube_assembly_id", "cost"), [("TA-1", 2.5), ("TA-2", 9.0)]
    )


def test_large_file_is_read_in_multiple_splits(spark, tmp_path):
    write_landing_file(
        tmp_path,
        DAY_1,
        "price_quote.csv",
        CSV_HEADER,
        *[f"TA-{n},S-1,,{n}" for n in range(2000)],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        folder = stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    assert len(list(local_path(folder).glob("*.parquet"))) > 1
    assert_rows_equal(
        read_staged(spark, folder).select("annual_usage"), [(n,) for n in range(2000)]
    )


def test_header_only_file_produces_empty_load(spark, tmp_path):
    write_landing_file(tmp_path, DAY_1, "comp_boss.csv", ",".join(COMPONENTS.columns))
    staged_df = read_staged(spark, stage_day(spark, str(tmp_path), COMPONENTS, DAY_1))
    assert (staged_df.schema, staged_df.count()) == (COMPONENTS.schema, 0)


@pytest.mark.parametrize(
    ("header", "lines", "costs"),
    [
        ("unknown,names", ["1,2", "3"], [None, None]),
        ("cost", ['""', "1", "cost"], [None, 1.0, None]),
        ('"cost",,"a,b",', ["1,2,3,4"], [1.0]),
        ("cost,_corrupt_record,_metadata", ["1,2,3", "2"], [1.0, 2.0]),
        ("cost", ["1" + ",x" * 1_100_000], [1.0]),
        (
            "cost,supplier",
            ["\t\t", "cost,supplier", "  ", "cost,supplier", "1"],
            [None, None, None, 1.0],
        ),
        ("supplier,cost", ["x" * 2_000_000 + ",1"], [1.0]),
    ],
    ids=[
        "unknown",
        "one column",
        "odd names",
        "reserved names",
        "overlong",
        "tabs, headers",
        "huge field",
    ],
)
def test_stage_day_preserves_all_rows_of_edge_case_files(
    spark, tmp_path, header, lines, costs
):
    write_landing_file(tmp_path, DAY_1, "price_quote.csv", header, *lines)
    staged_df = read_staged(spark, stage_day(spark, str(tmp_path), QUOTES, DAY_1))
    assert_rows_equal(staged_df.select("cost"), [(cost,) for cost in costs])


def test_part_files_with_mismatched_headers_fail_without_leaving_output(
    spark, tmp_path
):
    write_landing_file(tmp_path, DAY_1, "price_quote.csv/a.csv", "cost,quantity", "1,2")
    write_landing_file(tmp_path, DAY_1, "price_quote.csv/b.csv", "quantity,cost", "2,1")
    with pytest.raises(Exception, match="header"):
        stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    assert not (tmp_path / "staging" / "carga_30012024").exists()


def test_missing_extract_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    with pytest.raises(FileNotFoundError):
        convert_extract(spark, str(tmp_path), QUOTES.name)


def test_convert_extract_infers_schema_from_oldest_extract(spark, tmp_path):
    write_landing_file(tmp_path, DAY_3, "parts.csv", "id", "later")
    write_landing_file(
        tmp_path,
        DAY_2,
        "parts.csv",
        "id,ID,id,weight,big,net cost,seen,blank",
        "1,a,x,0.5,1,0.0,2024-01-01,",
        "01,A,y,NA,3000000000,-0,2024-01-01 00:00:00,",
        "2,a",
    )
    folder = convert_extract(spark, str(tmp_path), "parts")
    assert local_path(folder) == tmp_path / "staging" / "carga" / "parts"
    assert_rows_equal(
        profile_staged(spark, [folder]).drop("source"),
        [
            (1, "id", "int", 3, 0, 2),
            (2, "ID", "string", 3, 0, 2),
            (3, "weight", "string", 3, 1, 2),
            (4, "big", "bigint", 3, 1, 2),
            (5, "net cost", "double", 3, 1, 1),
            (6, "seen", "timestamp", 3, 1, 1),
            (7, "blank", "string", 3, 3, 0),
        ],
    )
    files_before = read_all_files(local_path(folder))
    with pytest.raises(FileExistsError):
        convert_extract(spark, str(tmp_path), "parts")
    assert read_all_files(local_path(folder)) == files_before


COMPRESSORS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


@pytest.fixture
def large_extract(tmp_path):
    """Write one part file per codec, with a byte order mark, blank lines before the header and malformed lines after it."""
    data_lines = [f"TA-{n**7 % 10**18},{n}" for n in range(40_000)]
    text = "\r\n".join(
        ["\ufeff", "  ", "supplier,quantity", *data_lines, "\t", "supplier,quantity"]
    )
    for suffix, compress in COMPRESSORS.items():
        part_file = write_landing_file(
            tmp_path, DAY_1, f"price_quote.csv/part 1%.csv{suffix}"
        )
        part_file.write_bytes(compress(text.encode()))
    return write_landing_file(tmp_path, DAY_1, "price_quote.csv/empty.csv").parent


def measure_scans(spark, folder, work):
    bytes_before = get_bytes_read(spark)
    result = work()
    return (get_bytes_read(spark) - bytes_before) / sum(
        path.stat().st_size for path in folder.iterdir()
    ), result


def test_stage_day_scans_each_part_file_once_and_drops_only_headers(
    spark, tmp_path, large_extract
):
    scans, folder = measure_scans(
        spark, large_extract, lambda: stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    )
    assert 1 <= scans < 1.35
    staged_df = read_staged(spark, folder)
    assert staged_df.filter("quantity IS NOT NULL").count() == 4 * 40_000
    assert_rows_equal(
        staged_df.filter("quantity IS NULL").select("supplier"),
        [("\t",), ("supplier",)] * 4,
    )


def test_schema_inference_adds_one_scan(spark, tmp_path, large_extract):
    scans, folder = measure_scans(
        spark, large_extract, lambda: convert_extract(spark, str(tmp_path), QUOTES.name)
    )
    assert 2 <= scans < 2.35
    assert read_staged(spark, folder).dtypes == [
        ("supplier", "string"),
        ("quantity", "string"),
    ]


@pytest.mark.parametrize("suffix", [".gz", ".zst"])
def test_large_unsplittable_file_is_scanned_once_and_repartitioned(
    spark, tmp_path, suffix
):
    rows = [
        (f"S-{n**7 % 10**18}", n) if n % 3 else ("repeated", 0) for n in range(150_000)
    ]
    text = "\n".join(
        ["supplier,quantity", *[f"{name},{n}" for name, n in rows], "supplier,quantity"]
    )
    write_landing_file(
        tmp_path, DAY_1, f"price_quote.csv/large.csv{suffix}"
    ).write_bytes(COMPRESSORS[suffix](text.encode()))
    extract_dir = write_landing_file(
        tmp_path, DAY_1, "price_quote.csv/small.csv", "supplier,quantity", "plain,1"
    ).parent
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        scans, folder = measure_scans(
            spark, extract_dir, lambda: stage_day(spark, str(tmp_path), QUOTES, DAY_1)
        )
    staged_df = read_staged(spark, folder)
    assert_rows_equal(
        staged_df.select("supplier", "quantity"),
        [*rows, ("supplier", None), ("plain", 1)],
    )
    assert 1 <= scans < 1.35
    assert (
        max(
            row["count"]
            for row in collect_records(staged_df.groupBy("_metadata.file_name").count())
        )
        < len(rows) / 4
    )


def test_part_files_that_fit_in_one_task_are_not_shuffled(
    spark, tmp_path, large_extract
):
    extract = Extract(spark, FileSystem(spark, str(tmp_path)), str(large_extract))
    assert "Exchange" not in get_physical_plan(
        extract.scan(QUOTES.schema, Observation())
    )


def test_schema_inference_is_unaffected_by_repartitioning(spark, tmp_path):
    text = "\n".join(
        ["whole,mixed", *[f"{n},{n}" for n in range(20_000)], "3000000000,0.5"]
    )
    write_landing_file(tmp_path, DAY_1, "parts.csv.gz").write_bytes(
        gzip.compress(text.encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        staged_df = read_staged(spark, convert_extract(spark, str(tmp_path), "parts"))
    assert (staged_df.dtypes, staged_df.count()) == (
        [("whole", "bigint"), ("mixed", "double")],
        20_001,
    )


def test_part_file_headers_are_read_without_spark_job_and_excluded_from_inference(
    spark, tmp_path
):
    part_files = [
        write_landing_file(tmp_path, DAY_1, f"parts.csv/{n}.csv", "size", str(n))
        for n in range(70)
    ]
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("opening", "opening an extract")
    extract = Extract(
        spark, FileSystem(spark, str(tmp_path)), str(part_files[0].parent)
    )
    spark.sparkContext.setJobGroup("other", "")
    assert (
        extract.infer_schema().simpleString() == "struct<size:int>"
        and list(get_job_ids("opening")) == []
    )


def test_backslash_escapes_quotes_and_backslashes_in_quoted_fields(spark, tmp_path):
    raw_to_parsed = {
        r'"3\" pipe, \\x"': '3" pipe, \\x',
        r'"a\b"': r"a\b",
        r"a\\b": r"a\\b",
        r'"end\\"': "end\\",
    }
    write_landing_file(
        tmp_path,
        DAY_1,
        "price_quote.csv",
        r'"a\",b",supplier,quantity',
        *[f"x,{field},1" for field in raw_to_parsed],
    )
    staged_df = read_staged(spark, stage_day(spark, str(tmp_path), QUOTES, DAY_1))
    assert_rows_equal(
        staged_df.select("supplier", "quantity"),
        [(text, 1) for text in raw_to_parsed.values()],
    )


def test_interrupted_staging_is_not_loaded_and_can_be_retried(spark, lake, tmp_path):
    write_landing_file(tmp_path, DAY_1, "price_quote.csv", CSV_HEADER, CSV_LINE)
    folder = stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    (local_path(folder) / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="not finished"):
        load_staged(lake, QUOTES, folder, DAY_1)
    assert (
        read_staged(spark, stage_day(spark, str(tmp_path), QUOTES, DAY_1)).count() == 1
    )
