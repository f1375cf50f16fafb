"""Schemas and write constraints for the four rental tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

LOWEST_RATING = 1
HIGHEST_RATING = 5

# Sequence number in order of first arrival. Feed rows with the same value are exact duplicates.
SEQ = "seq"


class ColumnDefault(Enum):
    """Column defaults that are not constants."""

    RUN_TIME = "run_time"


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``max_length`` is in code points; ``refers_to`` is the table that a foreign key references.
    """

    name: str
    dtype: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    refers_to: str | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key, generated on insert."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        if name not in self.columns:
            raise ValueError(f"{self.name} has no column {name!r}")
        return self.fields[self.columns.index(name)]

    def with_field(self, field: Field) -> TableSpec:
        return replace(self, fields=(*self.fields, field))


USERS = TableSpec(
    "users",
    (
        Field("user_id", ID, required=True, unique=True),
        Field("name", TEXT, required=True, max_length=100),
        Field("email", TEXT, required=True, unique=True, max_length=150),
        Field("phone", TEXT, max_length=20),
        Field("created_at", TimestampNTZType(), default=ColumnDefault.RUN_TIME),
    ),
)

PROPERTIES = TableSpec(
    "rental_properties",
    (
        Field("property_id", ID, required=True, unique=True),
        Field("host_id", ID, required=True, refers_to=USERS.name),
        Field("title", TEXT, required=True, max_length=200),
        Field("description", TEXT),
        Field("city", TEXT, max_length=100),
        Field("address", TEXT, max_length=200),
        Field("price_per_night", MONEY, required=True),
        Field("max_guests", IntegerType()),
    ),
)

BOOKINGS = TableSpec(
    "bookings",
    (
        Field("booking_id", ID, required=True, unique=True),
        Field("property_id", ID, required=True, refers_to=PROPERTIES.name),
        Field("guest_id", ID, required=True, refers_to=USERS.name),
        Field("check_in", DateType(), required=True),
        Field("check_out", DateType(), required=True),
        Field("total_price", MONEY),
        Field("status", TEXT, max_length=50),
    ),
)

RATING = Field("rating", IntegerType())

REVIEWS = TableSpec(
    "reviews",
    (
        Field("review_id", ID, required=True, unique=True),
        Field("booking_id", ID, unique=True, refers_to=BOOKINGS.name),
        RATING,
        Field("comment", TEXT),
        Field("created_at", TimestampNTZType(), default=ColumnDefault.RUN_TIME),
    ),
)

# Optional column on the properties table that counts bookings inserted since it was added.
BOOKING_COUNT = Field("booking_count", LongType(), default=0)

# In dependency order: parent tables before child tables.
TABLES = (USERS, PROPERTIES, BOOKINGS, REVIEWS)

# Maps each table to its name in SQL queries and SQL dumps.
SQL_NAMES = {**{spec.name: spec.name for spec in TABLES}, PROPERTIES.name: "properties"}


def get_table_spec(name: str) -> TableSpec:
    for spec in TABLES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"unknown table {name!r}; expected one of {[spec.name for spec in TABLES]}"
    )


def get_child_tables(parent: TableSpec) -> list[tuple[TableSpec, Field]]:
    """Return the (child table, foreign key) pairs that reference ``parent``."""
    return [
        (child, field)
        for child in TABLES
        for field in child.foreign_keys
        if field.refers_to == parent.name
    ]
