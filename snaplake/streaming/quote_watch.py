"""Streaming quote reports, updated incrementally and corrected for late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaplake.cleaning import get_min_prices_per_load
from snaplake.functions.values import all_not_null, is_finite
from snaplake.history.quotes import build_price_timeline
from snaplake.lake import DailyTable, Lake, PublishedTable
from snaplake.schemas import ASSEMBLY_ID, BILLS, QUOTES, QUOTE_KEY
from snaplake.store import open_store
from snaplake.streaming.feeds import open_feed, reset_stream_after_corrections
from snaplake.streaming.runner import (
    get_batch_name,
    merge_available_now,
    run_available_now,
    aggregate_by_key,
)

MISSING_BILLS_TABLE = "quotes_missing_bills"
WEEKS_TABLE = "supplier_weeks"
PRICES_TABLE = "quote_prices"
LAST_PRICES_TABLE = "last_prices"
PRICE_CHANGES_TABLE = "price_changes"

# Weeks are partitioned by year. Years are clamped to this range so mistyped dates don't each create a partition.
_FIRST_YEAR, _LAST_YEAR = 2000, 2100


def stream_quotes_missing_bills(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report quoted assemblies that have no bill ingested on the same or the previous day.

    A stream-stream outer join would need a watermark, buffer every quote in state, and never emit the most recent
    days. Instead, both streams feed one running aggregate per day and assembly, and a report row is deleted when
    its bill arrives. Each batch rewrites only the days whose quotes it adds to or matches with a bill. After a
    correction in a source lake, the report is rebuilt from that lake's current data.
    """
    store = open_store(spark, folder)
    lake = Lake(spark, root)
    key_cols = ["ingest_date", ASSEMBLY_ID]
    schema = StructType.fromDDL(
        f"ingest_date date, {ASSEMBLY_ID} string, quotes bigint"
    )
    table = lake.daily(MISSING_BILLS_TABLE).create(schema)
    stream = reset_stream_after_corrections(
        store, (QUOTES, BILLS), MISSING_BILLS_TABLE, table
    )
    quotes, bills = (
        open_feed(store, source, lake, stream).rows for source in (QUOTES, BILLS)
    )
    quotes = quotes.selectExpr(*key_cols, "1 AS quotes", "false AS covered")
    covered_days = (
        "explode(array(ingest_date, date_add(ingest_date, 1))) AS ingest_date"
    )
    bills = bills.selectExpr(
        covered_days, ASSEMBLY_ID, "0 AS quotes", "true AS covered"
    )
    quote_counts = (
        quotes.unionByName(bills)
        .filter(all_not_null(ASSEMBLY_ID))
        .groupBy(*key_cols)
        .agg(F.sum("quotes").alias("quotes"), F.bool_or("covered").alias("covered"))
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.withColumn("covered", F.lit(False))
            .unionByName(updates)
            .groupBy(*key_cols)
            .agg(F.max("quotes").alias("quotes"), F.bool_or("covered").alias("covered"))
            .filter("NOT covered")
            .drop("covered")
        )

    return merge_available_now(
        lake, stream, quote_counts.filter("quotes > 0"), table, upsert
    )


def stream_supplier_weeks(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain the distinct quote count and cost range per supplier and quote week, including all late data.

    State is keyed by quote rather than by week, so a large supplier is distributed across all tasks and no
    per-week set of quotes is needed. Each batch rewrites only the year partitions in which it changes a week.
    """
    lake = Lake(spark, root)
    quotes = open_feed(
        open_store(spark, folder), QUOTES, lake, WEEKS_TABLE
    ).rows.filter(all_not_null(*QUOTE_KEY))
    cost = F.when(is_finite("cost"), F.col("cost"))
    quote_stats = aggregate_by_key(
        quotes,
        QUOTE_KEY,
        min_cost=F.min(cost),
        max_cost=F.max(cost),
        last_ingest_date=F.max("ingest_date"),
    )

    week_start = F.expr("date_sub(to_date(quote_date), weekday(to_date(quote_date)))")
    year = F.make_date(
        F.greatest(F.least(F.year(week_start), F.lit(_LAST_YEAR)), F.lit(_FIRST_YEAR)),
        F.lit(1),
        F.lit(1),
    )
    deltas = quote_stats.withColumns(
        {
            "week_start": week_start,
            "year": year,
            "quotes": F.col("is_new").cast("bigint"),
        }
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("supplier", "week_start", "year")
            .agg(
                F.sum("quotes").alias("quotes"),
                F.min("min_cost").alias("min_cost"),
                F.max("max_cost").alias("max_cost"),
                F.max("last_ingest_date").alias("last_ingest_date"),
            )
        )

    stream_df = deltas.select(
        "supplier",
        "week_start",
        "quotes",
        "min_cost",
        "max_cost",
        "last_ingest_date",
        "year",
    )
    table = lake.daily(WEEKS_TABLE, "year").create(stream_df.schema)
    return merge_available_now(lake, WEEKS_TABLE, stream_df, table, upsert).drop("year")


def stream_price_changes(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report each change in a quote's price between successive days on which the quote appears.

    Each batch's prices are appended to a table partitioned by day, and the report is recomputed from the batch's
    earliest day onward: only that day when loads arrive in order, and all later days when one is late or reloaded.
    Each quote's last price before that day is stored, so older partitions are read only when a day arrives late.
    """
    lake = Lake(spark, root)
    quotes = open_feed(
        open_store(spark, folder), QUOTES, lake, PRICE_CHANGES_TABLE
    ).rows
    prices = lake.daily(PRICES_TABLE).create(get_min_prices_per_load(quotes).schema)
    schema = build_price_timeline(prices.read()).schema
    report_table = lake.daily(PRICE_CHANGES_TABLE).create(schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(PRICES_TABLE, batch_id)
        prices.append(get_min_prices_per_load(batch), batch_name)
        days = prices.days()
        start_day = next(
            (day for day in days if prices.has_load(day, batch_name)), None
        )
        if start_day is not None:
            prices_df = (
                prices.read()
                .select(prices.schema.names)
                .filter(F.col("ingest_date") >= start_day)
            )
            if start_day > days[0]:
                prices_df = prices_df.unionByName(
                    _get_last_prices(
                        lake.published(LAST_PRICES_TABLE), prices, start_day
                    )
                )
            timeline = build_price_timeline(prices_df)
            changes = timeline.filter(
                (F.col("ingest_date") >= start_day)
                & (F.col("cost") != F.col("previous_cost"))
            )
            report_table.replace(
                changes, batch_name, [day for day in days if day >= start_day]
            )

    run_available_now(lake, PRICE_CHANGES_TABLE, quotes, process_batch)
    return report_table.read().select(schema.names)


def _get_last_prices(
    cache_table: PublishedTable, prices: DailyTable, cutoff_day: date
) -> DataFrame:
    """Return each quote's last price before `cutoff_day`.

    The cached prices are updated incrementally, or rebuilt if a partition they cover has changed.
    """
    current_marks = {
        str(day): prices.mark(day) for day in prices.days() if day < cutoff_day
    }
    cached_marks = cache_table.properties.get("marks", {})
    if cached_marks == current_marks:
        return cache_table.read()
    is_cache_valid = cached_marks and cached_marks.items() <= current_marks.items()
    days_to_read = [
        date.fromisoformat(day)
        for day in current_marks
        if not (is_cache_valid and day in cached_marks)
    ]
    prices_df = (
        prices.read()
        .select(prices.schema.names)
        .filter(F.col("ingest_date").isin(days_to_read))
    )
    last_prices = (
        (prices_df.unionByName(cache_table.read()) if is_cache_valid else prices_df)
        .groupBy(*QUOTE_KEY)
        .agg(F.expr("max(struct(ingest_date, loaded_at, -cost AS negated)) AS last"))
    )
    columns = "last.ingest_date", "last.loaded_at", "-last.negated AS cost"
    return cache_table.publish(
        last_prices.selectExpr(*QUOTE_KEY, *columns), marks=current_marks
    )
