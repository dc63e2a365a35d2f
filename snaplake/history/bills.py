"""Bill of materials history: an engineering change log and an as-of join from offers to bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import get_filled_slots, component_id_array
from snaplake.functions.days import date_array
from snaplake.functions.values import all_not_null
from snaplake.operators.skew import find_hot_keys, salted_join
from snaplake.schemas import (
    ASSEMBLY_ID,
    BILLS,
    COMPONENT_ID,
    MISSING_MARKER,
    OFFER_KEY,
    QUOTES,
)
from snaplake.session import literal_dataframe
from snaplake.store import open_store


def build_change_log(bill_history_df: DataFrame, days: list[date]) -> DataFrame:
    """Return each assembly's component additions, removals and quantity changes between consecutive load days.

    Most bills do not change from day to day, so each distinct bill is unpivoted only once, along with the days it
    appears on. A component is compared only on days when one of its quantities appears or disappears. It has one
    entry per quantity, regardless of how many distinct bills reference it.
    """
    calendar_rows = (
        {"ingest_date": day, "day": index} for index, day in enumerate(days)
    )
    calendar_df = literal_dataframe(
        bill_history_df.sparkSession, calendar_rows, "ingest_date date, day int"
    )
    indexed_df = bill_history_df.select(*BILLS.columns, "ingest_date").join(
        F.broadcast(calendar_df), "ingest_date"
    )
    versions_df = indexed_df.groupBy(*BILLS.columns).agg(
        F.collect_set("day").alias("days")
    )
    timelines_df = (
        get_filled_slots(versions_df, "days")
        .fillna(MISSING_MARKER, "quantity")
        .withColumn("day", F.explode("days"))
        .groupBy(ASSEMBLY_ID, COMPONENT_ID, "quantity")
        .agg(F.collect_set("day").alias("days"))
        .groupBy(ASSEMBLY_ID, COMPONENT_ID)
        .agg(F.collect_list(F.struct("quantity", "days")).alias("held"))
        .filter(F.exists("held", lambda version: F.size(version.days) < len(days)))
    )

    def get_quantities_on(day: Column) -> Column:
        active_versions = F.filter(
            "held", lambda version: F.array_contains(version.days, day)
        )
        return F.sort_array(active_versions.quantity)

    def get_change_days(version: Column) -> Column:
        next_days = F.transform(version.days, lambda day: day + 1)
        return F.concat(
            F.array_except(version.days, next_days),
            F.array_except(next_days, version.days),
        )

    day, dates = F.col("day"), date_array(days)
    change_type_sql = "CASE WHEN size(old) = 0 THEN 'added' WHEN size(new) = 0 THEN 'removed' ELSE 'requantified' END"
    return (
        timelines_df.withColumn(
            "day",
            F.explode(
                F.array_distinct(F.flatten(F.transform("held", get_change_days)))
            ),
        )
        .filter(day.between(1, len(days) - 1))
        .withColumns({"old": get_quantities_on(day - 1), "new": get_quantities_on(day)})
        .withColumns(
            {"previous_date": F.get(dates, day - 1), "ingest_date": F.get(dates, day)}
        )
        .selectExpr(
            "ingest_date",
            ASSEMBLY_ID,
            COMPONENT_ID,
            "previous_date",
            f"{change_type_sql} AS change",
            "if(size(old) > 0, old, NULL) AS old_quantities",
            "if(size(new) > 0, new, NULL) AS new_quantities",
        )
    )


def find_substitutions(change_log_df: DataFrame) -> DataFrame:
    """Find component pairs where an assembly had exactly one removal and exactly one addition on the same day."""
    swaps_df = (
        change_log_df.groupBy(ASSEMBLY_ID, "ingest_date")
        .agg(
            F.expr(
                "count_if(change = 'removed') = 1 AND count_if(change = 'added') = 1 AS is_swap"
            ),
            F.expr(
                f"min({COMPONENT_ID}) FILTER (WHERE change = 'removed') AS replaced"
            ),
            F.expr(
                f"min({COMPONENT_ID}) FILTER (WHERE change = 'added') AS replacement"
            ),
        )
        .filter("is_swap")
    )
    return swaps_df.groupBy("replaced", "replacement").agg(
        F.count_distinct(ASSEMBLY_ID).alias("assemblies"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
    )


def join_offers_to_bills_as_of(
    quote_history_df: DataFrame, bill_history_df: DataFrame
) -> DataFrame:
    """Join each offer to its assembly's components as of the offer's first load, and flag if they have since changed.

    Each assembly's history is collected into one array, so the as-of join becomes an equi-join on the assembly ID
    that returns one row per offer.
    """
    quotes_df = quote_history_df.filter(all_not_null(*OFFER_KEY))
    offers_df = quotes_df.groupBy(*OFFER_KEY).agg(
        F.min("ingest_date").alias("first_seen")
    )
    timelines_df = (
        bill_history_df.filter(all_not_null(ASSEMBLY_ID))
        .select(
            ASSEMBLY_ID,
            F.col("ingest_date").alias("bill_day"),
            F.explode_outer(component_id_array()),
        )
        .groupBy(ASSEMBLY_ID, "bill_day")
        .agg(F.sort_array(F.collect_set("col")).alias("components"))
        .groupBy(ASSEMBLY_ID)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("bill_day", "components")), asc=False
            ).alias("newest_first")
        )
    )
    return (
        salted_join(
            offers_df,
            timelines_df,
            [ASSEMBLY_ID],
            "left",
            find_hot_keys(quotes_df, [ASSEMBLY_ID]),
        )
        .withColumn(
            "applied",
            F.expr("get(filter(newest_first, bill -> bill.bill_day <= first_seen), 0)"),
        )
        .selectExpr(
            *OFFER_KEY,
            "first_seen",
            "applied.bill_day",
            "applied.components",
            "applied.components != newest_first[0].components AS bill_changed",
        )
    )


def bill_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each assembly's engineering changes from the full extracts, which do not record changes explicitly."""
    store = open_store(spark, folder)
    return build_change_log(store.history(BILLS), store.days(BILLS))


def component_substitutions(spark: SparkSession, folder: str) -> DataFrame:
    """Find components that engineering has swapped one for one and that may therefore be interchangeable."""
    return find_substitutions(bill_changes(spark, folder))


def quotes_with_bill_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the components each offer was priced for, flagging offers made stale by a later bill change."""
    store = open_store(spark, folder)
    return join_offers_to_bills_as_of(store.history(QUOTES), store.history(BILLS))
