"""Reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platemart.sources.files import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``data_dir``.

    The queries read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
    """
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))
