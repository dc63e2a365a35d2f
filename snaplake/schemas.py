"""Definitions of the three sources and the declared schemas of their extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sentinel values that the extracts use for missing and unknown data.
MISSING_MARKER = "NA"
UNKNOWN_MARKER = 9999

# Join keys between the sources: a quote references an assembly, whose bill references components in eight slots.
ASSEMBLY_ID = "tube_assembly_id"
COMPONENT_ID = "component_id"
SLOTS = range(1, 9)


@dataclass(frozen=True)
class Source:
    """An upstream system that delivers one full extract per day.

    `name` is used for its CSV file and staging folder, and `table` for its lake table. `key` is the column that
    identifies the entity a row describes; like any other column, it may contain nulls and duplicates.
    """

    name: str
    table: str
    key: str
    description: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The names of all non-key columns."""
        return [name for name in self.columns if name != self.key]

    @property
    def history_schema(self) -> StructType:
        """The source schema followed by the load's ingest date and arrival timestamp."""
        metadata_schema = _schema(ingest_date=DateType(), loaded_at=TimestampNTZType())
        return StructType(self.schema.fields + metadata_schema.fields)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT = StringType()

QUOTES = Source(
    name="price_quote",
    table="price_quote",
    key=ASSEMBLY_ID,
    description="supplier prices per assembly and order quantity",
    schema=_schema(
        tube_assembly_id=_TEXT,
        supplier=_TEXT,
        quote_date=TimestampNTZType(),
        annual_usage=IntegerType(),
        min_order_quantity=IntegerType(),
        bracket_pricing=_TEXT,
        quantity=IntegerType(),
        cost=DoubleType(),
    ),
)

BILLS = Source(
    name="bill_of_materials",
    table="bills_of_materials",
    key=ASSEMBLY_ID,
    description="assemblies with their eight component slots",
    schema=_schema(
        tube_assembly_id=_TEXT,
        **{
            f"{field}_{slot}": _TEXT
            for slot in SLOTS
            for field in ("component_id", "quantity")
        },
    ),
)

COMPONENTS = Source(
    name="comp_boss",
    table="comp_boss",
    key=COMPONENT_ID,
    description="boss components with their class and dimensions",
    schema=_schema(
        component_id=_TEXT,
        component_type_id=_TEXT,
        type=_TEXT,
        connection_type_id=_TEXT,
        outside_shape=_TEXT,
        base_type=_TEXT,
        height_over_tube=DoubleType(),
        bolt_pattern_long=_TEXT,
        bolt_pattern_wide=_TEXT,
        groove=_TEXT,
        base_diameter=_TEXT,
        shoulder_diameter=_TEXT,
        unique_feature=_TEXT,
        orientation=_TEXT,
        weight=_TEXT,
    ),
)

SOURCES = (BILLS, COMPONENTS, QUOTES)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

# Data types of the non-string columns, regardless of which file they appear in.
TYPED_COLUMNS = {
    field.name: field.dataType
    for source in SOURCES
    for field in source.schema
    if field.dataType != _TEXT
}

# An offer is one supplier's pricing for one assembly on one date, with one quote per quantity.
OFFER_KEY = [ASSEMBLY_ID, "supplier", "quote_date"]
QUOTE_KEY = [*OFFER_KEY, "quantity"]
