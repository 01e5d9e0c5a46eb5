"""Load staged CSV files into the landing table. Each file is either loaded in full or rejected.

``stage_dir`` is a folder or the path of a single file. All files are read regardless of name, unless ``skip_markers``
is set to skip marker files and partial uploads such as ``_SUCCESS`` or ``.part``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import IntegerType

from platemart.functions.timestamps import load_timestamp
from platemart.model import BIGINT, LISTINGS, TEXT, Table
from platemart.operators.keys import with_consecutive_ids
from platemart.sources.files import Folder
from platemart.sources.scratch import materialize, scratch_scope
from platemart.sources.stage import staged_files
from platemart.sources.staged_csv import read_records
from platemart.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Write schema of the landing table. Reading it as LISTINGS omits the source file path.
LANDED_LISTINGS = Table(LISTINGS.name, {"file_path": TEXT, **LISTINGS.types})
# Long records are split across rows; concatenate them in chunk order to reconstruct the record.
MALFORMED_RECORDS = Table(
    "malformed_records",
    {"file_path": TEXT, "position": BIGINT, "chunk": IntegerType(), "record": TEXT},
)
LOAD_HISTORY = Table(
    "load_history", {"file_path": TEXT, "status": TEXT, "run_no": IntegerType()}
)
_FINISHED_RUNS = "finished_ingest_runs"
_LOADER = "landing_table_loader"


def validate_files(
    spark: SparkSession, stage_dir: str, *, skip_markers: bool = False
) -> DataFrame:
    """Validate staged files without loading them. Returns each file's record count, malformed record count,
    first malformed position, and whether it is loadable.
    """
    files_df = staged_files(spark, stage_dir, skip_markers=skip_markers)
    counts_df = (
        read_records(files_df, LISTINGS.schema)
        .filter(col("chunk") == 1)
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            count_if("malformed").alias("malformed"),
            F.min(when(col("malformed"), col("position"))).alias("first_malformed"),
        )
    )
    summary_df = (
        files_df.select("file_path")
        .join(counts_df, "file_path", "left")
        .fillna(0, ["records", "malformed"])
    )
    return summary_df.withColumn("loadable", col("malformed") == 0)


def replace_landing_table(
    change: Change, stage_dir: str, *, skip_markers: bool = False
) -> DataFrame:
    """Create or replace the landing table from all staged files, and return its listings.

    Files with malformed records are rejected. ``MALFORMED_RECORDS`` lists those files and the offending records.
    """
    for table in (LANDED_LISTINGS, MALFORMED_RECORDS, LOAD_HISTORY):
        change.truncate(table)
    change.progress[_LOADER] = "a full load"
    with scratch_scope():
        _load_valid_files(
            change, staged_files(change.spark, stage_dir, skip_markers=skip_markers)
        )
    if change.folders[MALFORMED_RECORDS.name]:
        log.warning(
            "Some staged files were rejected. Table %s names each of them.",
            MALFORMED_RECORDS.name,
        )
    return change.read(LISTINGS)


def load_new_files(
    warehouse: Warehouse,
    stage_dir: str,
    *,
    modified_before: datetime | None = None,
    files_per_commit: int = 20_000,
    max_commits: int | None = None,
    skip_markers: bool = False,
) -> int:
    """Run one incremental load, appending the staged files whose paths are not in the load history.

    Rows and history entries are committed atomically in batches of ``files_per_commit`` files, so an
    interruption loses at most one batch of work and never skips a file. A run that is interrupted or reaches
    ``max_commits`` resumes with the same run number on the next call. ``modified_before`` defers newer files,
    which may still be uploading, to a later run. Returns the number of files processed.
    """
    snapshot = warehouse.snapshot()
    run_no = snapshot.progress.get(_FINISHED_RUNS, 0) + 1
    processed_count = 0
    with scratch_scope():
        files_df = staged_files(warehouse.spark, stage_dir, skip_markers=skip_markers)
        if modified_before is not None:
            files_df = files_df.filter(
                col("modified_at") < load_timestamp(modified_before)
            )
        new_files_df = materialize(
            files_df.join(snapshot.read(LOAD_HISTORY), "file_path", "left_anti")
        )
        for commit_count, (batch_df, batch_size) in enumerate(
            _iter_file_batches(new_files_df, files_per_commit)
        ):
            if commit_count == max_commits:
                return processed_count
            with scratch_scope(), warehouse.change() as change:
                _load_batch(change, batch_df, run_no)
            processed_count += batch_size
    with warehouse.change() as change:
        change.progress[_FINISHED_RUNS] = run_no
    return processed_count


def load_named_file(
    warehouse: Warehouse, file_path: str, stage_dir: str | None = None
) -> bool:
    """Append one file's records to the landing table, even if it was already loaded. Returns True on success.

    A file with a malformed record is rejected: its path is logged and no table changes. The path is relative to
    ``stage_dir`` if provided. It is recorded in the load history as given, so incremental runs skip it.
    """
    resolved_path = (
        Folder(warehouse.spark, stage_dir).child(file_path) if stage_dir else file_path
    )
    if not Folder(warehouse.spark, resolved_path).is_file():
        raise FileNotFoundError(resolved_path)
    with scratch_scope(), warehouse.change() as change:
        file_df = staged_files(warehouse.spark, resolved_path).withColumn(
            "file_path", lit(file_path)
        )
        records_df = read_records(file_df, LISTINGS.schema)
        # The loadable flag applies to the whole file, so checking one record is enough.
        if not all(record.loadable for record in records_df.select("loadable").take(1)):
            log.warning("%s was rejected, because it has malformed records.", file_path)
            return False
        change.append(LANDED_LISTINGS, records_df)
        change.append(LOAD_HISTORY, file_df.withColumn("status", lit("loaded")))
    return True


def reconcile_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the load history with each file's actual row count in the landing table."""
    snapshot = warehouse.snapshot()
    row_counts_df = (
        snapshot.read(LANDED_LISTINGS)
        .groupBy("file_path")
        .agg(count("*").alias("landed_rows"))
    )
    return (
        snapshot.read(LOAD_HISTORY)
        .join(row_counts_df, "file_path", "left")
        .fillna(0, ["landed_rows"])
    )


def claim_landing_table(change: Change, loader: str) -> None:
    """Register the landing table's loader, or raise if another populated it: each loader tracks only its own files."""
    if change.progress.setdefault(_LOADER, loader) != loader:
        raise ValueError(
            f"The landing table was filled by {change.progress[_LOADER]}; {loader} would repeat files."
        )


def _iter_file_batches(
    files_df: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield batches of at most ``batch_size`` files, each with its file count."""
    total = files_df.count()
    if total > batch_size:
        files_df = materialize(
            with_consecutive_ids(files_df, "number", [col("file_path")])
        )
    for offset in range(0, total, batch_size):
        batch_df = (
            files_df.filter(col("number").between(offset + 1, offset + batch_size))
            if total > batch_size
            else files_df
        )
        yield batch_df, min(batch_size, total - offset)


def _load_valid_files(change: Change, files_df: DataFrame) -> DataFrame:
    """Append records from valid files, quarantine malformed records, and return the rejected files' paths."""
    routes = {LANDED_LISTINGS: col("loadable"), MALFORMED_RECORDS: col("malformed")}
    return (
        change.route(read_records(files_df, LISTINGS.schema), routes)[MALFORMED_RECORDS]
        .select("file_path")
        .distinct()
    )


def _load_batch(change: Change, files_df: DataFrame, run_no: int) -> None:
    claim_landing_table(change, "the incremental load")
    rejected_df = _load_valid_files(change, files_df).withColumn(
        "status", lit("rejected")
    )
    history_df = files_df.join(rejected_df, "file_path", "left").fillna(
        "loaded", ["status"]
    )
    change.append(
        LOAD_HISTORY, history_df.withColumn("run_no", lit(run_no)).coalesce(1)
    )
