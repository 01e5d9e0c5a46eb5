"""Warehouse table definitions and the rules for matching listings to dimension members."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from platemart.functions.text import normalised

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and declared columns. Schemas are never inferred from files."""

    name: str
    types: Mapping[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


class TableSource(Protocol):
    """A source that tables can be read from: a data folder, a warehouse or a warehouse transaction."""

    def read(self, table: Table) -> DataFrame: ...


def text_columns(*names: str) -> dict[str, DataType]:
    """Declare a string column for each of the given names."""
    return dict.fromkeys(names, TEXT)


# The listing schema, in the column order of the staged CSV files.
LISTINGS = Table(
    "listings_raw",
    text_columns(
        "url",
        "address",
        "name",
        "online_order",
        "book_table",
        "rate",
        "votes",
        "phone",
        "location",
        "rest_type",
        "dish_liked",
        "cuisines",
        "approx_cost",
        "reviews_list",
        "menu_item",
        "listed_in_type",
        "listed_in_city",
    ),
)

FEED = Table(
    "listing_feed",
    {
        "record_id": BIGINT,
        "seen_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
        **LISTINGS.types,
    },
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension of the star schema. Its rows are called members.

    ``attributes`` maps each member column to the listing column it is copied from. A listing matches a
    member when every ``match_on`` column is equal after applying ``canonical``; null never matches. Members
    are distinct by raw value but are matched in canonical form, so a listing can match several.
    """

    name: str
    table: Table
    attributes: Mapping[str, str]
    match_on: tuple[str, ...]
    canonical: Callable[[str], Column]

    @property
    def id(self) -> str:
        """The surrogate key column name, in both the dimension and the fact table."""
        return f"{self.name}_id"

    @property
    def key(self) -> list[str]:
        """The column names of the computed join key."""
        return [f"{column}_key" for column in self.match_on]

    def member_key(self) -> list[Column]:
        """Return the join key expressions for a member."""
        return [
            self.canonical(column).alias(key)
            for column, key in zip(self.match_on, self.key)
        ]

    def listing_key(self) -> list[Column]:
        """Return the join key expressions for a listing."""
        return [
            self.canonical(self.attributes[column]).alias(key)
            for column, key in zip(self.match_on, self.key)
        ]

    def listing_attributes(self) -> list[Column]:
        """Return the listing columns aliased to this dimension's column names."""
        return [col(source).alias(column) for column, source in self.attributes.items()]


# Restaurant attributes that can change while the name and url stay the same.
RESTAURANT_DETAILS = ("address", "online_order", "book_table")
_RESTAURANT_ATTRIBUTES = ("name", *RESTAURANT_DETAILS, "url")

RESTAURANT = Dimension(
    name="restaurant",
    table=Table(
        "dim_restaurant",
        {
            "restaurant_id": BIGINT,
            **text_columns(*_RESTAURANT_ATTRIBUTES),
            "created_at": TIMESTAMP,
        },
    ),
    attributes={column: column for column in _RESTAURANT_ATTRIBUTES},
    match_on=("name", "url"),
    canonical=normalised,
)
LOCATION = Dimension(
    name="location",
    table=Table("dim_location", {"location_id": BIGINT, "phone": TEXT}),
    attributes={"phone": "phone"},
    match_on=("phone",),
    canonical=trim,
)
CUISINE = Dimension(
    name="cuisine",
    table=Table(
        "dim_cuisine", {"cuisine_id": BIGINT, "dishes_liked": TEXT, "cuisines": TEXT}
    ),
    attributes={"dishes_liked": "dish_liked", "cuisines": "cuisines"},
    match_on=("dishes_liked", "cuisines"),
    canonical=trim,
)
TYPE = Dimension(
    name="type",
    table=Table("dim_type", {"type_id": BIGINT, "listed_in_type": TEXT}),
    attributes={"listed_in_type": "listed_in_type"},
    match_on=("listed_in_type",),
    canonical=trim,
)
DIMENSIONS = (RESTAURANT, LOCATION, CUISINE, TYPE)

MEMBER_IDS = {dimension.id: BIGINT for dimension in DIMENSIONS}
MEASURES = {"cost_for_two": BIGINT, "rating": DOUBLE, "votes": BIGINT}
FACT = Table("fact_restaurant", {"fact_id": BIGINT, **MEMBER_IDS, **MEASURES})

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)
