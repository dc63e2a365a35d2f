"""Validation and compaction of a bill's eight component slots. Both are row-wise and require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.cleaning import component_id_array, explode_slots, slot_array
from snaplake.functions.values import is_populated, piece_count
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENT_ID, MISSING_MARKER, SLOTS
from snaplake.store import read_current


def find_slot_errors(bills_df: DataFrame) -> DataFrame:
    """Return one row per bill, slot and error. A slot can have several errors; duplicate bills are not deduplicated."""
    has_component = is_populated(COMPONENT_ID)
    has_quantity = is_populated("quantity")
    error_conditions = {
        "no_quantity": has_component & ~has_quantity,
        "no_component": has_quantity & ~has_component,
        "bad_quantity": has_quantity & ~F.col("quantity").rlike(r"\A0*+[1-9][0-9]*\z"),
        "after_gap": has_component & (F.col("slot") > 1) & ~is_populated("previous"),
        "repeated_component": has_component
        & (F.expr("array_position(all_ids, component_id)") < F.col("slot")),
    }
    return (
        explode_slots(
            bills_df.withColumn("all_ids", slot_array(COMPONENT_ID)), "all_ids"
        )
        .withColumn("previous", F.expr("get(all_ids, slot - 2)"))
        .withColumn(
            "fault",
            F.explode(
                F.array(
                    *[
                        F.when(condition, name)
                        for name, condition in error_conditions.items()
                    ]
                )
            ),
        )
        .filter("fault IS NOT NULL")
        .select(ASSEMBLY_ID, "slot", "fault", COMPONENT_ID, "quantity")
    )


def compact_slots(bills_df: DataFrame) -> DataFrame:
    """Deduplicate each bill's components, sum their quantities and pack them in order starting at slot 1.

    If any quantity of a component cannot be parsed, its total is unknown and is set to the missing-value marker.
    """

    def sum_quantities(component_id: Column) -> Column:
        quantities = F.zip_with(
            "all_ids",
            "counts",
            lambda slot_component_id, quantity: F.when(
                slot_component_id == component_id, quantity
            ).otherwise(0),
        )
        return F.aggregate(
            quantities, F.lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
        ).cast("string")

    compacted_df = bills_df.select(
        ASSEMBLY_ID,
        component_id_array().alias("ids"),
        slot_array(COMPONENT_ID).alias("all_ids"),
        F.transform(slot_array("quantity"), piece_count).alias("counts"),
    ).withColumn("totals", F.transform("ids", sum_quantities))
    return compacted_df.selectExpr(
        ASSEMBLY_ID,
        *[
            f"coalesce(get({array_column}, {slot - 1}), '{MISSING_MARKER}') AS {field}_{slot}"
            for slot in SLOTS
            for field, array_column in ((COMPONENT_ID, "ids"), ("quantity", "totals"))
        ],
    )


def bill_slot_faults(spark: SparkSession, folder: str) -> DataFrame:
    """List the slot validation errors in the current bills for their maintainers to fix."""
    return find_slot_errors(read_current(spark, folder, BILLS))


def repack_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the current bills, keeping the source schema, so that equivalent bills compare equal."""
    return compact_slots(read_current(spark, folder, BILLS))
