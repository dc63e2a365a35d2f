"""Key uniqueness and referential integrity checks across quotes, bills and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.cleaning import (
    get_distinct_ids_with_flag,
    component_id_array,
    explode_slots,
)
from snaplake.functions.values import all_not_null, ascii_upper, is_populated
from snaplake.operators.reshape import union_all
from snaplake.operators.skew import salted_join
from snaplake.schemas import (
    ASSEMBLY_ID,
    BILLS,
    COMPONENT_ID,
    COMPONENTS,
    QUOTES,
    Source,
)
from snaplake.store import read_snapshots


def repeated_ids(rows: DataFrame, source: Source) -> DataFrame:
    """Return each duplicate id with its row count, its distinct row count and the columns whose values conflict."""
    # Wrap values in a struct so that min and max do not skip nulls.
    differing_columns_sql = ", ".join(
        f"if(min(struct({name})) != max(struct({name})), '{name}', NULL)"
        for name in sorted(source.attributes)
    )
    # Duplicates are rare, so find them using only the key column and skip the all-column comparison for unique ids.
    duplicate_ids = (
        rows.groupBy(source.key).count().filter("count > 1").select(source.key)
    )
    return (
        salted_join(rows, duplicate_ids, [source.key], "semi")
        .groupBy(*source.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.lit(source.name).alias("source"), F.col(source.key).alias("id"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.expr(
                f"array_compact(array({differing_columns_sql})) AS differing_columns"
            ),
        )
    )


def find_unmatched_ids(
    quotes: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ids found on only one side of a relationship, flagging those that match when ignoring case and padding."""
    kind = """CASE
        WHEN link = 'assembly' THEN if(named = 0, 'quote_without_bill', 'bill_without_quote')
        ELSE if(named = 0, 'unknown_component', 'unused_component')
    END AS kind"""
    return (
        _count_both_sides(quotes, bills, components)
        .filter("naming = 0 OR named = 0")
        .withColumn(
            "near_match", F.expr("naming_spellings > 0 AND named_spellings > 0")
        )
        .selectExpr(kind, "id", "naming + named AS occurrences", "near_match")
    )


def find_repairable_ids(
    quotes: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Return orphaned ids in quotes and slots that have exactly one `matching_id` when ignoring case and padding."""
    return (
        _count_both_sides(quotes, bills, components)
        .filter("named = 0 AND named_spellings = 1")
        .selectExpr(
            "link", "id", "named_spelling AS matching_id", "naming AS occurrences"
        )
    )


def coverage(quotes: DataFrame, bills: DataFrame, components: DataFrame) -> DataFrame:
    """Count quotes and assemblies by whether all, some or none of their components match, with the reason if none do."""
    component_refs = bills.select(
        ASSEMBLY_ID, F.explode_outer(component_id_array()).alias(COMPONENT_ID)
    )
    per_bill = (
        salted_join(
            component_refs,
            get_distinct_ids_with_flag(components, COMPONENT_ID, "known"),
            [COMPONENT_ID],
            "left",
        )
        .groupBy(ASSEMBLY_ID)
        .agg(F.count(COMPONENT_ID).alias("named"), F.count("known").alias("known"))
    )
    status = """CASE
        WHEN tube_assembly_id IS NULL THEN 'no_id'
        WHEN named IS NULL THEN 'no_bill'
        WHEN named = 0 THEN 'empty_bill'
        WHEN known = 0 THEN 'none_known'
        WHEN known < named THEN 'some_known'
        ELSE 'all_known'
    END AS status"""
    per_status = (
        quotes.groupBy(ASSEMBLY_ID)
        .count()
        .join(per_bill, ASSEMBLY_ID, "left")
        .groupBy(F.expr(status))
        .agg(F.sum("count").alias("quotes"), F.count(ASSEMBLY_ID).alias("assemblies"))
    )
    summary_df = per_status.agg(
        F.sum("quotes").alias("total"), F.collect_list(F.struct("*")).alias("statuses")
    )
    return summary_df.select(F.inline("statuses"), "total").selectExpr(
        "* EXCEPT (total)", "quotes / total AS share"
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate assembly and component ids in the current snapshots, which inflate the serving tables' arrays."""
    sources = (BILLS, COMPONENTS)
    return union_all(
        map(repeated_ids, read_snapshots(spark, folder, *sources), sources)
    )


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """List current ids present in one table but missing from the other, flagging case or padding mismatches."""
    return find_unmatched_ids(*read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS))


def id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest unambiguous id corrections that would fix broken references."""
    return find_repairable_ids(
        *read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS)
    )


def quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the join coverage of the current quotes, from quote to bill to component catalogue."""
    return coverage(*read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS))


def _count_both_sides(
    quotes: DataFrame, bills: DataFrame, components: DataFrame
) -> DataFrame:
    """Count referencing (`naming`) and referenced (`named`) rows per link and id, plus each side's spelling variants.

    Both sides of both relationships are counted in a single aggregation, which avoids a join that hot keys could skew.
    """
    sides = [
        ("assembly", True, quotes.select(ASSEMBLY_ID)),
        ("assembly", False, bills.select(ASSEMBLY_ID)),
        (
            "component",
            True,
            explode_slots(bills)
            .filter(is_populated(COMPONENT_ID))
            .select(COMPONENT_ID),
        ),
        ("component", False, components.select(COMPONENT_ID)),
    ]
    ids = union_all(
        df.toDF("id").withColumns(
            {"link": F.lit(link), "is_naming": F.lit(is_referencing)}
        )
        for link, is_referencing, df in sides
    )
    normalized_id_window = Window.partitionBy("link", ascii_upper(F.trim("id")))
    return (
        ids.filter(all_not_null("id"))
        .groupBy("link", "id")
        .agg(
            F.expr("count_if(is_naming) AS naming"),
            F.expr("count_if(NOT is_naming) AS named"),
        )
        .withColumns(
            {
                "naming_spellings": F.expr("count_if(naming > 0)").over(
                    normalized_id_window
                ),
                "named_spellings": F.expr("count_if(named > 0)").over(
                    normalized_id_window
                ),
                "named_spelling": F.expr("min(if(named > 0, id, NULL))").over(
                    normalized_id_window
                ),
            }
        )
    )
