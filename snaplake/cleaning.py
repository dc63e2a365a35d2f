"""Cleaning steps shared by most jobs: unpivoting bill slots to long format and filtering valid quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.values import (
    all_not_null,
    is_populated,
    is_finite,
    is_positive,
    parse_measure,
)
from snaplake.operators.reshape import unpivot_groups
from snaplake.operators.snapshots import max_row_per_key
from snaplake.schemas import (
    ASSEMBLY_ID,
    BILLS,
    COMPONENT_ID,
    MISSING_MARKER,
    OFFER_KEY,
    QUOTE_KEY,
    SLOTS,
)


def explode_slots(bills_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each bill into eight rows, including empty slots.

    The result has the assembly id, `extra_columns`, `slot`, `component_id` and `quantity`.
    """
    column_groups = [
        {COMPONENT_ID: f"component_id_{slot}", "quantity": f"quantity_{slot}"}
        for slot in SLOTS
    ]
    return unpivot_groups(
        bills_df, [ASSEMBLY_ID, *extra_columns], column_groups, "slot"
    )


def get_filled_slots(bills_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the slots with a populated component id, skipping bills with a null assembly id."""
    return explode_slots(
        bills_df.filter(all_not_null(ASSEMBLY_ID)), *extra_columns
    ).filter(is_populated(COMPONENT_ID))


def slot_array(field: str) -> Column:
    """Return a bill row's eight component ids or eight quantities as an array."""
    return F.array(*[f"{field}_{slot}" for slot in SLOTS])


def component_id_array() -> Column:
    """Return a bill row's distinct, non-missing component ids as a sorted array."""
    return F.sort_array(
        F.array_except(slot_array(COMPONENT_ID), F.lit([None, MISSING_MARKER]))
    )


def get_assembly_component_pairs(bills_df: DataFrame) -> DataFrame:
    """Return the distinct (assembly, component) pairs across all bills."""
    return get_filled_slots(bills_df).select(ASSEMBLY_ID, COMPONENT_ID).distinct()


def deduplicate_bills(bills_df: DataFrame) -> DataFrame:
    """Keep one bill per assembly, taking the maximum row so that the result does not depend on row order."""
    return max_row_per_key(
        bills_df.filter(all_not_null(ASSEMBLY_ID)), ASSEMBLY_ID, BILLS.attributes
    )


def get_distinct_ids_with_flag(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Return the distinct non-null values of `key`, with `flag_column` set to true to mark matches in a left join."""
    return (
        df.select(key)
        .filter(all_not_null(key))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )


def get_component_weights(components_df: DataFrame) -> DataFrame:
    """Return the maximum parseable `weight` per component, omitting components without one."""
    weights_df = components_df.select(
        COMPONENT_ID, parse_measure("weight").alias("weight")
    ).dropna()
    return weights_df.groupBy(COMPONENT_ID).agg(F.max("weight").alias("weight"))


def filter_valid_cost_quotes(quotes_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep quotes with a finite, positive cost and no nulls in `required_columns`."""
    return quotes_df.filter(
        is_positive("cost") & all_not_null("cost", *required_columns)
    )


def filter_valid_offer_quotes(quotes_df: DataFrame) -> DataFrame:
    """Keep quotes with a complete offer key, a positive quantity and a valid cost."""
    return filter_valid_cost_quotes(quotes_df, *OFFER_KEY).filter("quantity > 0")


def get_min_prices_per_load(quote_history_df: DataFrame) -> DataFrame:
    """Return the minimum finite cost per quote and load. Duplicates are combined map-side, before the first shuffle."""
    return (
        quote_history_df.filter(is_finite("cost") & all_not_null(*QUOTE_KEY))
        .groupBy(*QUOTE_KEY, "ingest_date", "loaded_at")
        .agg(F.min("cost").alias("cost"))
    )
