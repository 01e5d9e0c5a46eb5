"""Shared test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import string
import tracemalloc
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\tWORDS \r\n",
    "naïve café ÉTÉ 東京 🍜 a b c \x00 \x0b\x0c\x1c",
    "</s> <s> <|endoftext|> <0x41> it's we'll \\n",
]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abdegiklmnoprstuvé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to test for name collisions with an operator's own columns. Each value is the column's name."""
    return df.withColumns({name: lit(name) for name in names})


def table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


@contextmanager
def memory_below(megabytes: int) -> Iterator[None]:
    """Assert that peak Python and NumPy memory allocated within the block stays below ``megabytes``."""
    tracemalloc.start()
    try:
        yield
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < megabytes * 2**20, f"{peak_bytes / 2**20:.0f} MB were held"
