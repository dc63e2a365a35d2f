"""Quote history: a keyed table of every quote ever seen (the quote book), daily churn and snapshot diffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.cleaning import get_min_prices_per_load
from snaplake.functions.days import next_load_day
from snaplake.functions.values import all_not_null, is_finite
from snaplake.history.merging import MergeStep, merge_new_days, merge_runs
from snaplake.lake import Lake
from snaplake.operators.snapshots import diff_row_counts, snapshot, two_newest
from snaplake.schemas import QUOTE_KEY, QUOTES
from snaplake.store import open_store

QUOTE_BOOK_TABLE = "quote_book"


def merge_quotes(
    book: DataFrame | None, loads: DataFrame, step: MergeStep
) -> DataFrame:
    """Upsert full days into the quote book, marking quotes missing from the latest day as withdrawn.

    A quote's daily price is its minimum cost in that day's latest load containing the quote.
    """
    price = F.expr("-max(struct(loaded_at, -cost AS negated)).negated AS cost")
    daily_df = (
        loads.filter(is_finite("cost") & all_not_null(*QUOTE_KEY))
        .groupBy(*QUOTE_KEY, "ingest_date")
        .agg(price)
    )
    return merge_runs(book, daily_df, QUOTE_KEY, "cost", step).select(
        *QUOTE_KEY,
        F.expr("runs[0].first AS first_seen"),
        F.expr("element_at(runs, -1).last AS last_seen"),
        F.expr("runs[0].cost AS first_cost"),
        F.expr("element_at(runs, -1).cost AS cost"),
        F.expr(
            "size(filter(runs, (run, i) -> run.cost != get(runs, i - 1).cost)) AS price_changes"
        ),
        (F.expr("element_at(runs, -1).last") < step.newest).alias("withdrawn"),
        "runs",
    )


def build_price_timeline(prices_df: DataFrame) -> DataFrame:
    """Return each quote's price for every day it appears, along with its `previous_date` and `previous_cost`.

    `prices_df` has one row per quote and load, so window size depends on the history length, not on duplicate rows.
    """
    window = Window.partitionBy(*QUOTE_KEY).orderBy(
        "ingest_date", F.desc("loaded_at"), "cost"
    )
    lag_cols = {
        "previous_date": F.lag("ingest_date").over(window),
        "previous_cost": F.lag("cost").over(window),
    }
    return (
        prices_df.withColumn(
            "counts", ~lag_cols["previous_date"].eqNullSafe(F.col("ingest_date"))
        )
        .filter("counts")
        .withColumns(lag_cols)
        .select(*QUOTE_KEY, "ingest_date", *lag_cols, "cost")
    )


def compute_daily_churn(quote_history_df: DataFrame, days: list[date]) -> DataFrame:
    """Count distinct quotes per load day, and how many appeared, disappeared or changed price since the previous one.

    A quote is `added` the first time it is seen and `returned` after an absence, which may indicate an incomplete load.
    """
    timeline_df = build_price_timeline(
        get_min_prices_per_load(quote_history_df)
    ).withColumns(
        {
            "continues": next_load_day(F.col("previous_date"), days)
            == F.col("ingest_date"),
            "next_day": next_load_day(F.col("ingest_date"), days),
        }
    )
    # Count every quote as withdrawn on the next load day, then subtract those that are still present on that day.
    return (
        timeline_df.selectExpr(
            "*", "stack(2, ingest_date, true, next_day, false) AS (day, is_own)"
        )
        .filter("day IS NOT NULL")
        .groupBy(F.col("day").alias("ingest_date"))
        .agg(
            F.expr("count_if(is_own) AS quotes"),
            F.expr("count_if(is_own AND previous_date IS NULL) AS added"),
            F.expr("count_if(is_own AND NOT continues) AS returned"),
            F.expr(
                "count_if(NOT is_own) - count_if(is_own AND continues) AS withdrawn"
            ),
            F.expr("count_if(is_own AND continues AND cost > previous_cost) AS raised"),
            F.expr(
                "count_if(is_own AND continues AND cost < previous_cost) AS lowered"
            ),
        )
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows that were added, removed or changed count. With no key, a price change is a removal plus an addition."""
    change_type_sql = "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'recounted' END"
    return diff_row_counts(old_df, new_df).withColumn("change", F.expr(change_type_sql))


def merge_quote_book(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain a table with one row per quote ever seen, holding its first and latest price and a `withdrawn` flag."""
    table = Lake(spark, root).published(QUOTE_BOOK_TABLE)
    return merge_new_days(table, open_store(spark, folder), QUOTES, merge_quotes).drop(
        "runs"
    )


def quote_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returning and withdrawn quotes, and price increases and decreases, for each load day."""
    store = open_store(spark, folder)
    return compute_daily_churn(store.history(QUOTES), store.days(QUOTES))


def quote_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the two latest daily quote snapshots, so that consumers can apply only the changes."""
    store = open_store(spark, folder)
    old_df, new_df = (
        snapshot(store.history(QUOTES), day).select(QUOTES.columns)
        for day in two_newest(store.days(QUOTES))
    )
    return diff_snapshots(old_df, new_df)
