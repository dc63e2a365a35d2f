"""Serving tables: unpivoted bills, components nested per assembly, and quotes joined to those components.

The joins run once per refresh, so dashboard queries need none. Components are nested before the join with the quotes,
which preserves one row per quote regardless of how many components its assembly has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snaplake.cleaning import explode_slots
from snaplake.functions.values import all_not_null
from snaplake.lake import Lake
from snaplake.operators.ordering import sort_balanced
from snaplake.operators.reshape import GroupTooLargeError, nest
from snaplake.operators.skew import (
    KeySample,
    find_hot_keys,
    estimate_join_tasks,
    many_to_many_join,
    salted_join,
)
from snaplake.schemas import (
    ASSEMBLY_ID,
    BILLS,
    COMPONENT_ID,
    COMPONENTS,
    QUOTES,
    SOURCES,
    Source,
)
from snaplake.session import meanwhile
from snaplake.store import open_store, read_current, read_snapshots

UNPIVOTED_TABLE = "bill_of_materials_unpivot"
NESTED_TABLE = "nested_materials"
DASHBOARD_TABLE = "flat_grafico"
SERVING_TABLES = (UNPIVOTED_TABLE, NESTED_TABLE, DASHBOARD_TABLE)

# The dashboard's field names for a slot's component and quantity.
SLOT_FIELDS = ["componente", "quantidade"]
ATTRIBUTE_FIELDS = [*SLOT_FIELDS, *COMPONENTS.columns]

_SLOT_STRUCT = "struct(component_id AS componente, quantity AS quantidade) AS metricas"


def unpivot_bills(bills: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each bill into eight rows, including empty slots, with the assembly id and the slot struct `metricas`."""
    return explode_slots(bills, *keep).selectExpr(ASSEMBLY_ID, *keep, _SLOT_STRUCT)


def match_components(
    slots: DataFrame,
    components: DataFrame,
    also_on: Sequence[str] = (),
    sample: KeySample | None = None,
) -> DataFrame:
    """Flatten each unpivoted slot into its two fields and join it to every matching component row.

    Both sides can be skewed: the slots by empty slots and standard parts, the components by duplicate ids. Pass a
    `sample` of the slots on the join keys to share its scan with another step.
    """
    flat_slots = slots.select("*", "metricas.*").drop("metricas")
    lookup = components.withColumn("componente", F.col(COMPONENT_ID))
    return many_to_many_join(
        flat_slots, lookup, ["componente", *also_on], left_sample=sample
    )


def nest_components(
    slots: DataFrame,
    components: DataFrame,
    fields: Sequence[str] = ATTRIBUTE_FIELDS,
    tasks: int = 0,
) -> DataFrame:
    """Return one row per assembly with a known component, collecting all matches in `attributes`, sorted descending."""
    sample = KeySample(
        slots.select(ASSEMBLY_ID, "metricas.componente"), [ASSEMBLY_ID], ["componente"]
    )
    hot_keys = find_hot_keys(slots, [ASSEMBLY_ID], sample=sample)
    matches = match_components(slots, components, sample=sample)
    return nest(
        matches,
        [ASSEMBLY_ID],
        fields,
        "attributes",
        ascending=False,
        hot=hot_keys,
        tasks=tasks,
    )


def joinable_materials(
    bills: DataFrame,
    components: DataFrame,
    fields: Sequence[str] = ATTRIBUTE_FIELDS,
    tasks: int = 0,
) -> DataFrame:
    """Build the nested materials, excluding bills with a null assembly id because no quote can match them."""
    return nest_components(
        unpivot_bills(bills.filter(all_not_null(ASSEMBLY_ID))),
        components,
        fields,
        tasks,
    )


def attach_components(
    quotes: DataFrame,
    nested: DataFrame,
    also_on: Sequence[str] = (),
    grouped: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left join the quotes to `nested`, returning one row per quote with its assembly id renamed to `price_id`.

    Set `grouped` if `nested` is the direct output of `nest` on the same keys; see `salted_join`. By default, join
    parallelism is estimated from the number of quotes. Pass `tasks` if `estimate_join_tasks` was already called, so
    that the nesting and the join use the same task count.
    """
    keyed_quotes = quotes.withColumnRenamed(ASSEMBLY_ID, "price_id")
    lookup = nested.withColumn("price_id", F.col(ASSEMBLY_ID))
    join_keys = ["price_id", *also_on]
    sample = KeySample(keyed_quotes, join_keys)
    tasks = (
        estimate_join_tasks(keyed_quotes, lookup, sample) if tasks is None else tasks
    )
    joined_df = salted_join(
        keyed_quotes,
        lookup,
        join_keys,
        "left",
        grouped=grouped,
        tasks=tasks,
        sample=sample,
    )
    return joined_df.select(
        *keyed_quotes.columns, *[name for name in nested.columns if name not in also_on]
    )


def dashboard_order() -> list[Column]:
    """Return the sort order: matched assembly id descending, unmatched quotes last, ties broken by quote columns."""
    return [
        F.desc_nulls_last(ASSEMBLY_ID),
        *map(F.asc_nulls_last, ["price_id", *QUOTES.attributes]),
    ]


def compact_attributes(rows: DataFrame) -> DataFrame:
    """Reduce each `attributes` element to a `texts` array of 16 strings and its height, for clients needing few fields."""
    string_fields = [
        *SLOT_FIELDS,
        *[field.name for field in COMPONENTS.schema if field.dataType == StringType()],
    ]
    element_expr = f"struct(array({', '.join(f'a.{name}' for name in string_fields)}) AS texts, a.height_over_tube)"
    return rows.withColumn(
        "attributes", F.expr(f"transform(attributes, a -> {element_expr})")
    )


def rebuild_serving(lake: Lake) -> None:
    """Rebuild the three serving tables, in order, from the lake's latest snapshots.

    Each table records the loads it was built from and is skipped if those are still current. The snapshots are pinned
    once for all three tables, so a load that arrives mid-rebuild is deferred entirely to the next rebuild. The first
    two tables are written concurrently, since unpivoting the bills again is cheaper than reading the stored slots.
    """
    snapshots = {source.name: lake.snapshot(source) for source in SOURCES}
    quotes, bills, components = (
        snapshots[source.name] for source in (QUOTES, BILLS, COMPONENTS)
    )

    def rebuild_if_stale(
        name: str,
        sources: Sequence[Source],
        rows: Callable[[], DataFrame],
        **options: Callable,
    ) -> DataFrame:
        table = lake.published(name)
        built_from = {source.name: snapshots[source.name].mark for source in sources}
        if table.properties.get("built_from") == built_from:
            return table.read()
        return table.publish(rows(), **options, built_from=built_from)

    def build_slots() -> DataFrame:
        return unpivot_bills(bills.rows)

    def build_materials() -> DataFrame:
        return nest_components(build_slots(), components.rows)

    with meanwhile(
        lake.spark, lambda: rebuild_if_stale(UNPIVOTED_TABLE, [BILLS], build_slots)
    ) as wait:
        try:
            nested = rebuild_if_stale(
                NESTED_TABLE, [BILLS, COMPONENTS], build_materials, wait=wait
            )
        except GroupTooLargeError:
            # The oversized group may be the bills with a null assembly id, which the dashboard does not need.
            joinable = joinable_materials(bills.rows, components.rows)
            rebuild_if_stale(
                DASHBOARD_TABLE,
                SOURCES,
                lambda: attach_components(quotes.rows, joinable),
                wait=wait,
            )
            raise
    rebuild_if_stale(
        DASHBOARD_TABLE, SOURCES, lambda: attach_components(quotes.rows, nested)
    )


def read_dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a lake's stored dashboard table. For an archive or a stale table, build it in a scratch lake instead."""
    store = open_store(spark, folder)
    if isinstance(store, Lake):
        table = store.published(DASHBOARD_TABLE)
        if table.properties.get("built_from") == _snapshot_markers(store, SOURCES):
            return table.read()
    return publish_dashboard_table(spark, folder)


def publish_dashboard_table(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Rebuild the dashboard table directly from the snapshots in `folder` and read it back by its catalog name."""
    quotes, bills, components = read_snapshots(spark, folder, QUOTES, BILLS, COMPONENTS)
    tasks = estimate_join_tasks(quotes)
    dashboard_df = attach_components(
        quotes, joinable_materials(bills, components, tasks=tasks), tasks=tasks
    )
    return Lake(spark, root).published(DASHBOARD_TABLE).publish(dashboard_df)


def bill_of_materials_unpivot(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the current bills in long format, one row per slot, so that components can be joined on one column."""
    return (
        Lake(spark, root)
        .published(UNPIVOTED_TABLE)
        .publish(unpivot_bills(read_current(spark, folder, BILLS)))
    )


def nested_materials(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish each assembly's known components as a single array and return the rows sorted by assembly id."""
    bills, components = read_snapshots(spark, folder, BILLS, COMPONENTS)
    published_df = (
        Lake(spark, root)
        .published(NESTED_TABLE)
        .publish(nest_components(unpivot_bills(bills), components))
    )
    return compact_attributes(published_df.orderBy(ASSEMBLY_ID))


def quotes_with_components(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the dashboard table, one row per current quote, and return it in the dashboard's sort order.

    Quotes whose assembly has no known component are kept with a null array. The stored table is unordered, so only
    readers that need the ordering pay for the sort.
    """
    return compact_attributes(
        sort_balanced(publish_dashboard_table(spark, folder, root), dashboard_order())
    )


def slot_component_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Left join all eight slots of each current bill to the component catalogue, to show what the nesting drops."""
    bills, components = read_snapshots(spark, folder, BILLS, COMPONENTS)
    slots = explode_slots(bills).selectExpr(
        ASSEMBLY_ID, "slot", _SLOT_STRUCT, f"{COMPONENT_ID} AS named"
    )
    return salted_join(
        slots, components.withColumn("named", F.col(COMPONENT_ID)), ["named"], "left"
    ).drop("named")


def _snapshot_markers(lake: Lake, sources: Sequence[Source]) -> dict[str, str | None]:
    return {source.name: lake.snapshot_mark(source) for source in sources}
