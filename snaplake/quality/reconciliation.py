"""Reconciliation of the serving tables against the current snapshots, to run as a quality gate after each refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.values import row_hash
from snaplake.lake import Lake
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import salted_join
from snaplake.plans import serving
from snaplake.plans.loading import import_history
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENTS, QUOTES
from snaplake.session import parallel_map
from snaplake.store import Store, open_store


def reconcile(store: Store, lake: Lake) -> DataFrame:
    """Compare the serving tables in `lake` with the snapshots in `store`, returning one row per check.

    Each side is reduced to a row count and a sum of row hashes, which requires no sorting or shuffling of rows.
    `agrees` is false if a row is missing, duplicated or modified, or if a refresh left a table stale.
    """
    quotes_df, bills_df, components_df = parallel_map(
        lake.spark, store.current, [QUOTES, BILLS, COMPONENTS]
    )
    unpivoted_df, nested_df, dashboard_df = (
        lake.published(name).read()
        for name in (
            serving.UNPIVOTED_TABLE,
            serving.NESTED_TABLE,
            serving.DASHBOARD_TABLE,
        )
    )
    slots_df = serving.unpivot_bills(bills_df)
    attributes_hash = F.xxhash64("attributes").alias("attributes")
    checks = {
        "every slot is unpivoted": (
            slots_df.select(ASSEMBLY_ID, "metricas.*"),
            unpivoted_df.select(ASSEMBLY_ID, "metricas.*"),
        ),
        "every known component is nested": (
            serving.match_components(slots_df, components_df).select(
                ASSEMBLY_ID, *serving.ATTRIBUTE_FIELDS
            ),
            nested_df.select(ASSEMBLY_ID, F.inline("attributes")),
        ),
        "every quote is served": (
            quotes_df,
            dashboard_df.select("price_id", *QUOTES.attributes),
        ),
        "every quote has its components": (
            salted_join(
                quotes_df.select(ASSEMBLY_ID),
                nested_df.select(ASSEMBLY_ID, attributes_hash),
                [ASSEMBLY_ID],
            ),
            dashboard_df.filter("attributes IS NOT NULL").select(
                "price_id", attributes_hash
            ),
        ),
    }
    totals_df = union_all(
        df.select(
            F.lit(name).alias("check"),
            F.lit(side).alias("side"),
            F.count("*").alias("rows"),
            F.sum(row_hash(df.columns).cast("decimal(20, 0)")).alias("checksum"),
        )
        for name, df_pair in checks.items()
        for side, df in zip(("expected", "found"), df_pair)
    )
    return totals_df.groupBy("check").agg(
        F.expr("max(rows) FILTER (WHERE side = 'expected') AS expected_rows"),
        F.expr("max(rows) FILTER (WHERE side = 'found') AS found_rows"),
        F.expr("min(rows) = max(rows) AND min(checksum) <=> max(checksum) AS agrees"),
    )


def reconcile_serving(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Reconcile a lake's serving tables against its snapshots.

    An archive has no serving tables, so it is first imported into `root` and the tables are built there, which makes
    this an end-to-end check.
    """
    store = open_store(spark, folder)
    if isinstance(store, Lake):
        return reconcile(store, Lake(spark, root) if root else store)
    lake = Lake(spark, root)
    import_history(lake, folder)
    serving.rebuild_serving(lake)
    return reconcile(store, lake)
