"""Feeds derived from the quote stream: deduplicated quotes, and quotes enriched with their components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.lake import Lake
from snaplake.plans.serving import SLOT_FIELDS, attach_components, joinable_materials
from snaplake.schemas import ASSEMBLY_ID, BILLS, COMPONENTS, QUOTES
from snaplake.session import parallel_map
from snaplake.store import open_store
from snaplake.streaming.feeds import open_feed
from snaplake.streaming.runner import (
    append_available_now,
    get_batch_name,
    run_available_now,
    aggregate_by_key,
)

NEW_QUOTES_TABLE = "new_quotes"
ENRICHED_TABLE = "enriched_quotes"
LOOKUP_TABLE = "assembly_components"


def stream_new_quotes(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the quote stream, so that consumers receive each quote once rather than with every daily load.

    The deduplication key is all quote columns. The output table is partitioned by the date a quote was first seen.
    """
    lake = Lake(spark, root)
    quotes_df = open_feed(
        open_store(spark, folder), QUOTES, lake, NEW_QUOTES_TABLE
    ).rows
    first_seen_df = aggregate_by_key(
        quotes_df, QUOTES.columns, ingest_date=F.min("ingest_date")
    )
    new_quotes_df = append_available_now(
        lake,
        NEW_QUOTES_TABLE,
        first_seen_df.filter("is_new").drop("is_new"),
        lake.daily(NEW_QUOTES_TABLE),
    )
    return new_quotes_df.select(QUOTES.columns)


def stream_quotes_with_components(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Enrich each incoming quote with the known `components` of its assembly, as of the start of the run.

    The nested component lookup is materialized once per run, so each batch needs only one join. A day that is
    corrected in a source lake is also replaced in the output.
    """
    store = open_store(spark, folder)
    lake = Lake(spark, root)
    bills_df, components_df = parallel_map(spark, store.current, [BILLS, COMPONENTS])
    nested_df = joinable_materials(bills_df, components_df, [*SLOT_FIELDS, "weight"])
    lookup_df = lake.published(LOOKUP_TABLE).publish(
        nested_df.withColumnRenamed("attributes", "components")
    )

    def enrich_quotes(quotes_df: DataFrame) -> DataFrame:
        return attach_components(quotes_df.drop("loaded_at"), lookup_df).drop(
            ASSEMBLY_ID
        )

    schema = enrich_quotes(store.history(QUOTES).limit(0)).schema
    table = lake.daily(ENRICHED_TABLE).create(schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(enrich_quotes(batch_df), get_batch_name(ENRICHED_TABLE, batch_id))

    feed = open_feed(store, QUOTES, lake, ENRICHED_TABLE)
    feed.withdraw_from(table)
    run_available_now(lake, ENRICHED_TABLE, feed.rows, write_batch)
    return table.read().select(schema.names)
