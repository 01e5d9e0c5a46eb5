"""Encode listing columns as arrays of feature terms such as ``cuisines=thai``. The arrays are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    regexp_replace,
    transform,
)

from platemart.functions.listing import SERVICE_FLAGS, cost
from platemart.functions.text import normalised, token_set

_COST_BUCKETS_PER_DOUBLING = 3


def prefix(column: str) -> str:
    """Return the prefix for a column's feature terms."""
    return f"{column}="


def value_term(column: str, value: Column | None = None) -> Column:
    """Encode the column's normalised value, or ``value`` if given, as a single term. Null is a valid category."""
    text = normalised(column) if value is None else value.cast("string")
    return array(concat_ws("", lit(prefix(column)), text))


def list_terms(column: str, text: Column | None = None) -> Column:
    """Encode each distinct token in the comma-separated column, or in ``text`` if given, as a term."""
    tokens = coalesce(token_set(column if text is None else text), array())
    return transform(tokens, lambda token: concat(lit(prefix(column)), token))


def offer_terms() -> Column:
    """Build feature terms for service flags, listing type, city, restaurant type and cuisines."""
    scalar_terms = [
        value_term(column)
        for column in (*SERVICE_FLAGS, "listed_in_type", "listed_in_city")
    ]
    return concat(*scalar_terms, list_terms("rest_type"), list_terms("cuisines"))


def cost_term() -> Column:
    """Bucket the cost for two on a log scale, with each bucket about 25% higher than the previous one."""
    return value_term(
        "cost_band", floor(log2(cost(strip_commas=True)) * _COST_BUCKETS_PER_DOUBLING)
    )


def food_terms() -> Column:
    """Build feature terms for liked dishes, all menu items and restaurant type."""
    menu = regexp_replace("menu_item", r"[\[\]'\"]", "")
    return concat(
        list_terms("dish_liked"), list_terms("menu_item", menu), list_terms("rest_type")
    )
