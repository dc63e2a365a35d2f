"""Tests for conversion audit counts and rejection of corrupt extracts. All malformed lines are synthetic."""

import gzip

import pytest

from snaplake.cli import main
from snaplake.plans import refresh
from snaplake.plans.loading import load_staged, reload_extracts
from snaplake.plans.serving import DASHBOARD_TABLE
from snaplake.quality.deliveries import read_conversion_audits
from snaplake.schemas import QUOTES
from snaplake.sources.audits import Audit, CorruptExtractError, Tolerance
from snaplake.sources.staging import (
    convert_extract,
    read_staged,
    stage_day,
    get_staging_path,
)
from snaplake.streaming.ingest import load_new_staged
from tests.support import DAY_1, DAY_2, assert_rows_equal, write_landing_file, settings

CSV_HEADER = ",".join(QUOTES.columns)
CSV_LINE = "TA-1,S-1,2023-01-05,0,0,Yes,1,2.5"


def test_audit_counts_are_recorded_per_extract(spark, tmp_path):
    header = "cost,note,quantity,note,cost"
    lines = [
        "1.5,a,2,b,not read",
        '"1,5",a,NA,b,1',
        ',a,"",b,1',
        "  ",
        "2",
        "x,a,3,b,1,surplus",
        header,
    ]
    write_landing_file(tmp_path, DAY_1, "price_quote.csv", header, *lines)
    write_landing_file(tmp_path, DAY_1, "price_quote.more.csv", CSV_HEADER, CSV_LINE)
    write_landing_file(tmp_path, DAY_2, "price_quote.csv", CSV_HEADER)
    for day in (DAY_1, DAY_2):
        stage_day(spark, str(tmp_path), QUOTES, day)
    assert_rows_equal(
        read_conversion_audits(spark, str(tmp_path)).drop("source"),
        [
            (
                DAY_1,
                "price_quote.csv",
                6,
                4,
                1,
                1,
                [("cost", 3), ("quantity", 2)],
                QUOTES.columns[:6],
                ["note"],
            ),
            (DAY_1, "price_quote.more.csv", 1, 0, 0, 0, [], [], []),
            (DAY_2, "price_quote.csv", 0, 0, 0, 0, [], [], []),
        ],
    )


def test_audit_counts_are_summed_across_tasks_and_part_files(spark, tmp_path):
    lines = [
        "quantity,cost",
        *[f"{n**5 % 10**9},{'few' if n % 10 == 0 else n}" for n in range(20_000)],
    ]
    write_landing_file(tmp_path, DAY_1, "price_quote.csv/plain.csv", *lines)
    write_landing_file(tmp_path, DAY_1, "price_quote.csv/packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        stage_day(spark, str(tmp_path), QUOTES, DAY_1)
    audits_df = read_conversion_audits(spark, str(tmp_path))
    assert_rows_equal(
        audits_df.select("rows", "damaged_rows", "misfits"),
        [(40_000, 4_000, [("cost", 4_000)])],
    )


def test_root_without_conversions_has_no_audits(spark, tmp_path):
    assert read_conversion_audits(spark, str(tmp_path)).collect() == []


def test_tolerance_limits_are_inclusive():
    audit = Audit("a.csv", 100, 29, 0, 4, {"cost": 25}, ["supplier"], [])
    for tolerance in (Tolerance(), Tolerance(0.29, 1)):
        tolerance.check(audit)
    Tolerance(0, 0).check(Audit("empty.csv", 0, 0, 0, 0, {}, ["supplier"], []))
    with pytest.raises(
        CorruptExtractError,
        match="29 of 100 rows of a.csv are damaged: 4 long, 25 with an unfit cost",
    ):
        Tolerance(0.28).check(audit)
    with pytest.raises(CorruptExtractError, match="lacks the columns supplier"):
        Tolerance(missing_columns=0).check(audit)
    with pytest.raises(ValueError, match="share"):
        Tolerance(5)


@pytest.mark.parametrize(
    "lines",
    [
        [CSV_HEADER.replace(",", ";"), CSV_LINE.replace(",", ";")],
        [CSV_HEADER, CSV_LINE.replace("2023-01-05", "05/01/2023")],
    ],
    ids=["another separator", "another way of writing dates"],
)
def test_rejected_extract_is_not_loaded_until_corrected(
    spark, tmp_path, monkeypatch, lines
):
    def run_refresh(day):
        return refresh.refresh_day(
            spark, str(tmp_path), day, retry_delay=0, tolerance=Tolerance(0.1, 0)
        )

    write_landing_file(tmp_path, DAY_1, "price_quote.csv", CSV_HEADER, CSV_LINE)
    write_landing_file(tmp_path, DAY_2, "price_quote.csv", *lines)
    lake = run_refresh(DAY_1)
    monkeypatch.setattr(
        refresh.log, "exception", lambda *_: pytest.fail("a refusal was retried")
    )
    with pytest.raises(CorruptExtractError):
        run_refresh(DAY_2)
    load_new_staged(lake)
    with pytest.raises(ValueError, match="not finished"):
        load_staged(
            lake, QUOTES, get_staging_path(lake.root, QUOTES.name, DAY_2), DAY_2
        )
    with pytest.raises(CorruptExtractError):
        reload_extracts(lake, QUOTES, DAY_2, Tolerance(0.1, 0))
    assert lake.days(QUOTES) == [DAY_1]
    assert_rows_equal(
        lake.published(DASHBOARD_TABLE).read().select("price_id"), [("TA-1",)]
    )
    write_landing_file(
        tmp_path, DAY_2, "price_quote.csv", CSV_HEADER, CSV_LINE.replace("TA-1", "TA-2")
    )
    assert_rows_equal(
        run_refresh(DAY_2).published(DASHBOARD_TABLE).read().select("price_id"),
        [("TA-2",)],
    )


def test_infers_schema_across_same_day_extracts_by_column_name(spark, tmp_path):
    write_landing_file(
        tmp_path, DAY_1, "parts.csv", "id,size,weight,size", "1,2,0.5,not read"
    )
    write_landing_file(
        tmp_path, DAY_1, "parts.more.csv", "weight,added,size,id", "NA,7,2.5,3000000000"
    )
    staged_df = read_staged(spark, convert_extract(spark, str(tmp_path), "parts"))
    assert staged_df.dtypes == [
        ("id", "bigint"),
        ("size", "double"),
        ("weight", "string"),
        ("added", "int"),
    ]
    assert_rows_equal(staged_df, [(1, 2.0, "0.5", None), (3_000_000_000, 2.5, "NA", 7)])


def test_cli_enforces_tolerance_and_reports_audits(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("snaplake.cli.build_session", lambda: spark)
    write_landing_file(tmp_path, DAY_1, "price_quote.csv", CSV_HEADER, CSV_LINE, "TA-2")
    stage_args = [
        "stage",
        str(tmp_path),
        QUOTES.name,
        "--day",
        str(DAY_1),
        "--most-damaged",
    ]
    with pytest.raises(
        SystemExit, match="1 of 2 rows of .*price_quote.csv are damaged: 1 short"
    ):
        main([*stage_args, "0.4"])
    main([*stage_args, "0.5"])
    main(["audits", str(tmp_path)])
    assert "price_quote.csv" in capsys.readouterr().out
