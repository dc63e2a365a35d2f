"""Component history: a master table of every component ever seen, and SCD Type 2 versions of each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.days import next_load_day
from snaplake.functions.values import all_not_null
from snaplake.history.merging import MergeStep, merge_new_days, merge_runs
from snaplake.lake import Lake
from snaplake.operators.snapshots import latest_loads
from snaplake.schemas import COMPONENT_ID, COMPONENTS
from snaplake.store import open_store

MASTER_TABLE = "component_master"


def merge_components(
    master: DataFrame | None, loads: DataFrame, step: MergeStep
) -> DataFrame:
    """Upsert full days into the master. For each ID the latest day and load wins, with ties going to the greatest row."""
    attributes_sql = f"struct({', '.join(COMPONENTS.attributes)}) AS state"
    if master is not None and "runs" not in master.columns:
        # Migrate a legacy master that has no `runs` column and stores only each component's latest state.
        run_sql = f"struct(first_seen AS first, last_seen AS last, {attributes_sql})"
        master = master.selectExpr(COMPONENT_ID, f"array({run_sql}) AS runs")
    latest_state = F.expr(f"max(struct(loaded_at, {attributes_sql})).state AS state")
    daily_df = (
        loads.filter(all_not_null(COMPONENT_ID))
        .groupBy(COMPONENT_ID, "ingest_date")
        .agg(latest_state)
    )
    merged_df = merge_runs(master, daily_df, [COMPONENT_ID], "state", step).withColumn(
        "newest", F.element_at("runs", -1)
    )
    return merged_df.select(
        COMPONENT_ID,
        "newest.state.*",
        F.expr("runs[0].first AS first_seen"),
        F.expr("newest.last AS last_seen"),
        (F.col("newest.last") == step.newest).alias("active"),
        "runs",
    )


def build_component_versions(history_df: DataFrame, days: list[date]) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive load days on which a component was present and unchanged.

    `valid_to` is the first load day after the run, or null if the run is current. Only each day's latest load is used.
    """
    states_df = (
        latest_loads(history_df)
        .filter(all_not_null(COMPONENT_ID))
        .groupBy(COMPONENT_ID, "ingest_date")
        .agg(F.max(F.struct(*COMPONENTS.attributes)).alias("state"))
        .withColumn("next_day", next_load_day(F.col("ingest_date"), days))
    )
    # Rows are already deduplicated per component and day, so duplicates in the extracts cannot inflate the window.
    window = Window.partitionBy(COMPONENT_ID).orderBy("ingest_date")
    is_continuation = (
        F.lag(F.struct("next_day", "state"))
        .over(window)
        .eqNullSafe(F.struct(F.col("ingest_date").alias("next_day"), "state"))
    )
    return (
        states_df.withColumn("starts", ~is_continuation)
        .withColumn("version", F.count_if("starts").over(window).cast("int"))
        .groupBy(COMPONENT_ID, "version")
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max_by("next_day", "ingest_date").alias("valid_to"),
            F.first("state").alias("state"),
        )
        .select(COMPONENT_ID, "version", "valid_from", "valid_to", "state.*")
    )


def upsert_component_master(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain a table with one row per component ever seen, so that lookups from old bills still resolve.

    Each row holds the latest attributes, the `first_seen` and `last_seen` dates, and an `active` flag.
    """
    table = Lake(spark, root).published(MASTER_TABLE)
    return merge_new_days(
        table, open_store(spark, folder), COMPONENTS, merge_components
    ).drop("runs")


def component_history(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the daily component snapshots into numbered versions for point-in-time queries."""
    store = open_store(spark, folder)
    return build_component_versions(store.history(COMPONENTS), store.days(COMPONENTS))
