"""Helpers for changing a DataFrame's columns and types, and for unioning results with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from platemart.functions.formatting import as_text


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing ones with null, then append ``extra_columns``."""
    types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (col(field.name) if field.name in types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if types.get(field.name) != field.dataType
    }
    return df.withColumns(casts).select(*schema.names, *extra_columns)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def add_column(df: DataFrame, name: str, data_type: DataType) -> DataFrame:
    """Add an all-null column, unless a column with that name already exists."""
    return df if name in df.columns else df.withColumn(name, lit(None).cast(data_type))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns to new values in the rows that meet the condition, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, using the warehouse's formats."""
    non_string_fields = [field for field in df.schema if field.dataType != StringType()]
    return df.withColumns(
        {
            field.name: as_text(col(field.name), field.dataType)
            for field in non_string_fields
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, for consumers that chart or compute with the values rather than print them."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled_sections(
    sections: Mapping[str, DataFrame], label_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Union results with different schemas into one DataFrame of string columns.

    Each section's name goes into ``label_column``. Its columns map to ``value_columns`` by position, and the
    remaining value columns are padded with null.
    """

    def align_section(name: str, section: DataFrame) -> DataFrame:
        width = len(section.columns)
        if width > len(value_columns):
            raise ValueError(
                f"Section {name!r} has {width} columns, but there are {len(value_columns)} slots."
            )
        padding = [lit(None).cast("string")] * (len(value_columns) - width)
        return (
            cast_all_to_string(section)
            .select(lit(name), "*", *padding)
            .toDF(label_column, *value_columns)
        )

    return union_all(align_section(name, section) for name, section in sections.items())
