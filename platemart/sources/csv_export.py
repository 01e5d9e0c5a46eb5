"""Export tables and reports to CSV, and read the exports back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platemart.operators.columns import cast_all_to_string
from platemart.sources.files import Folder, TemporaryFolder, escape_glob

# The warehouse's CSV dialect: optional double quotes, embedded quotes doubled, \N for null, whitespace preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_FORMAT = {
    **CSV_DIALECT,
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "compression": "none",
}
# Spark readers ignore names that start with an underscore.
REPLACED_FOLDER = "_replaced"


def export_csv(
    df: DataFrame,
    target: str,
    *,
    single_file: bool = False,
    options: Mapping[str, str] = EXPORT_FORMAT,
    replaced_dir: str | None = None,
) -> None:
    """Write ``df`` as CSV part files in the ``target`` folder, replacing any previous export.

    Sort order is preserved when the files are read in name order. With ``single_file``, the parts are still written
    in parallel and then concatenated in that order. Raises ``FileExistsError`` if the target holds non-export data.

    The previous export stays in place until the new one is complete and is never deleted. It is archived in
    ``replaced_dir`` (default: ``REPLACED_FOLDER`` next to the target), which the user must clean up.
    """
    folder = Folder(df.sparkSession, target)
    if folder.is_file() or folder.count("[!_.]*") > folder.count("part-*.csv*"):
        raise FileExistsError(f"{target} holds something other than an earlier export.")
    string_df = cast_all_to_string(df)
    with _staged_overwrite(
        df.sparkSession, folder, replaced_dir or folder.sibling(REPLACED_FOLDER)
    ) as output_folder:
        if single_file:
            _write_single_file(string_df, output_folder, options)
        else:
            string_df.write.mode("append").options(**options).csv(output_folder.uri)


def read_export(
    spark: SparkSession,
    target: str,
    schema: StructType,
    options: Mapping[str, str] = EXPORT_FORMAT,
) -> DataFrame:
    """Read a CSV export, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(**options)
    ts_format = "yyyy-MM-dd HH:mm:ss.SSS"
    return reader.options(
        multiLine=True, mode="FAILFAST", timestampNTZFormat=ts_format
    ).csv(escape_glob(target))


@contextmanager
def _staged_overwrite(
    spark: SparkSession, folder: Folder, replaced_dir: str
) -> Iterator[Folder]:
    """Yield a staging folder that replaces ``folder`` on success, or ``folder`` itself if it is empty or missing."""
    if not folder.count("*"):
        yield folder
        return
    staging_folder = TemporaryFolder(spark, folder.parent, "_draft")
    try:
        yield staging_folder
        folder.move_to(
            f"{replaced_dir}/{folder.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        staging_folder.move_to(folder.uri)
    finally:
        staging_folder.remove()


def _write_single_file(
    string_df: DataFrame, folder: Folder, options: Mapping[str, str]
) -> None:
    """Write one empty or header-only CSV file, then append the data part files to it."""
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    string_df.limit(0).write.mode("append").options(**options, **no_success_marker).csv(
        folder.uri
    )
    parts_folder = TemporaryFolder(string_df.sparkSession, folder.uri, "_parts")
    string_df.write.mode("append").options(**{**options, "header": "false"}).csv(
        parts_folder.uri
    )
    folder.extend(
        folder.last_name("part-*"),
        [parts_folder.child(name) for name in parts_folder.names("part-*")],
    )
    parts_folder.remove()
    folder.publish("_SUCCESS", b"")
