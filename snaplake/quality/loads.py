"""Load quality checks for freshness, duplicate loads and row volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.days import load_folder_column, to_midnight
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import KeySample, repartition_by_keys, find_hot_keys
from snaplake.schemas import SOURCES, Source
from snaplake.session import required_tasks
from snaplake.store import Store, open_store


def check_freshness(store: Store) -> DataFrame:
    """Return each non-empty source's latest ingest date, row counts and lag in days behind the freshest source."""
    per_source_df = (
        _union_sources(
            store, lambda history_df, _: history_df.select("ingest_date", "loaded_at")
        )
        .groupBy("source", "ingest_date")
        .agg(F.count("*").alias("day_rows"), F.max("loaded_at").alias("arrival"))
        .groupBy("source")
        .agg(
            F.max("ingest_date").alias("day"),
            F.max_by("day_rows", "ingest_date").alias("snapshot_rows"),
            F.sum("day_rows").alias("total_rows"),
            F.max("arrival").alias("last_arrival"),
        )
    )
    # Collect the three source summaries into one row to compare them without scanning the tables again.
    summary_df = per_source_df.agg(
        F.max("day").alias("newest"), F.collect_list(F.struct("*")).alias("summaries")
    )
    return summary_df.select("newest", F.inline("summaries")).select(
        "source",
        to_midnight(F.col("day")).alias("partition_time"),
        load_folder_column(F.col("day")).alias("load_folder"),
        "snapshot_rows",
        "total_rows",
        "last_arrival",
        F.datediff("newest", "day").alias("days_behind"),
    )


def daily_counts(store: Store) -> DataFrame:
    """Return `row_count`, `distinct_rows` and non-null `distinct_ids` per source and ingest date.

    `distinct_rows` is computed over the source's columns. Map-side aggregation would hold a whole input split in
    memory, so rows are first repartitioned by date and id, with the partition count scaled to the row count. Both
    distinct counts are computed after that shuffle. Only rows with hot keys are aggregated map-side.
    """

    def count_by_id(df: DataFrame, source: Source) -> DataFrame:
        return (
            df.groupBy("ingest_date", *source.columns)
            .agg(F.count("*").alias("copies"))
            .groupBy("ingest_date", F.col(source.key).alias("id"))
            .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        )

    def count_by_day(history_df: DataFrame, source: Source) -> DataFrame:
        keys = ["ingest_date", source.key]
        sample = KeySample(history_df, keys)
        # A task holds each row twice: once in the partial aggregate and once in the final aggregate.
        num_tasks = max(
            required_tasks(history_df, 2 * sample.most_rows()),
            history_df.sparkSession.sparkContext.defaultParallelism,
        )
        hot_keys = find_hot_keys(history_df, keys, num_tasks, sample)
        cold_counts_df = count_by_id(
            repartition_by_keys(
                num_tasks,
                history_df.filter(~hot_keys.contains()) if hot_keys else history_df,
                keys,
            ),
            source,
        )
        id_counts_df = (
            cold_counts_df.unionByName(
                count_by_id(history_df.filter(hot_keys.contains()), source)
            )
            if hot_keys
            else cold_counts_df
        )
        return id_counts_df.groupBy("ingest_date").agg(
            F.sum("copies").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.count("id").alias("distinct_ids"),
        )

    return _union_sources(store, count_by_day).select(
        "source", "ingest_date", "row_count", "distinct_rows", "distinct_ids"
    )


def audit_days(store: Store) -> DataFrame:
    """Return load metrics per source and calendar day in the lake's date range, with zeros for missing days.

    A day loaded twice has a `row_count` of twice its `distinct_rows`, a late load has `late_rows`, and a truncated
    load has a low `volume_ratio`: the day's row count divided by that of the previous non-empty day.
    """
    load_stats_df = (
        _union_sources(
            store, lambda history_df, _: history_df.select("ingest_date", "loaded_at")
        )
        .groupBy("source", "ingest_date", "loaded_at")
        .count()
        .groupBy("source", "ingest_date")
        .agg(
            F.count("*").alias("loads"),
            F.sum("count").alias("row_count"),
            F.expr("sum(if(to_date(loaded_at) > ingest_date, count, 0)) AS late_rows"),
        )
    )
    distinct_counts_df = (
        _union_sources(
            store,
            lambda history_df, _: history_df.drop("loaded_at")
            .distinct()
            .select("ingest_date"),
        )
        .groupBy("source", "ingest_date")
        .agg(F.count("*").alias("distinct_rows"))
    )
    calendar_df = (
        load_stats_df.agg(
            F.sequence(F.min("ingest_date"), F.max("ingest_date")).alias("days")
        )
        .select(F.explode("days").alias("ingest_date"))
        .withColumn("source", F.explode(F.lit([source.name for source in SOURCES])))
    )
    join_keys = ["source", "ingest_date"]
    count_columns = ["loads", "row_count", "distinct_rows", "late_rows"]
    prior_days_window = (
        Window.partitionBy("source")
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        calendar_df.join(
            load_stats_df.join(distinct_counts_df, join_keys), join_keys, "left"
        )
        .withColumn(
            "earlier_rows",
            F.last("row_count", ignorenulls=True).over(prior_days_window),
        )
        .fillna(0, count_columns)
        .selectExpr(
            *join_keys, *count_columns, "row_count / earlier_rows AS volume_ratio"
        )
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the freshness of each source, since the serving tables join snapshots that may be days apart."""
    return check_freshness(open_store(spark, folder))


def lake_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report load metrics per source and calendar day to detect missing, duplicate, late or truncated loads."""
    return audit_days(open_store(spark, folder))


def _union_sources(
    store: Store, transform: Callable[[DataFrame, Source], DataFrame]
) -> DataFrame:
    return union_all(
        transform(store.history(source), source).withColumn(
            "source", F.lit(source.name)
        )
        for source in SOURCES
    )
