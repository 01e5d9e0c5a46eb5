"""Write and read WARC archives with deduplicated payloads, and resolve their revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemart.llm.batches import SLICE_BYTES, slice_batch
from platemart.llm.tables import read_table
from platemart.llm.task_files import (
    repartition_files,
    require_empty_folder,
    new_file,
    open_file,
    part_name,
)
from platemart.llm.warc_records import (
    default_http_head,
    encode_record,
    read_records,
    split_block,
)
from platemart.operators.columns import unique_column_name
from platemart.operators.joins import skew_join
from platemart.operators.keys import with_surrogate_ids
from platemart.operators.sizing import repartition_if_small
from platemart.sources.files import Folder
from platemart.sources.scratch import (
    materialize,
    resolve_output_folder,
    release,
    scratch_scope,
)
from platemart.sources.stage import list_files

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_COLUMNS = (
    "file string, record_type string, record_id string, page_id bigint, url string, date string, "
    "payload_digest string, payload_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_payload_bytes: int = 0,
    file_bytes: int = 2**30,
    id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str | None = None,
    http_head: str | None = None,
) -> None:
    """Write one record per page, with new headers, to ``.warc.gz`` files of about ``file_bytes`` in an empty folder.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the page with the largest integer id is written as
    a response, and the others as revisits of it. Only headers are shuffled by digest, so even a payload shared by a
    third of all pages causes no oversized task. ``captured_at`` and ``http_head`` name optional columns. Missing
    values default to the current time and the HTTP head of a successful HTML response.

    Text payloads are stored as UTF-8 without truncation, and nulls as empty. A missing URL becomes ``about:blank``;
    whitespace and control characters in URLs are percent-encoded. A page with a null id is always a response and is
    never the target of a revisit. Duplicate rows produce duplicate records. An empty input produces a folder with
    no archives.
    """
    folder = require_empty_folder(pages.sparkSession, output_dir)
    writer = _ArchiveWriter(folder.uri, uuid.uuid4(), int(time.time()), file_bytes)
    content = coalesce(col(payload).cast("binary"), lit(b""))
    captures = pages.select(
        col(id).cast("bigint").alias("id"),
        col(url).alias("url"),
        coalesce(
            unix_seconds(_optional_column(captured_at, "timestamp")), lit(writer.second)
        ).alias("second"),
        _optional_column(http_head, "binary").alias("head"),
        unhex(sha1(content)).alias("digest"),
        length(content).alias("length"),
        content.alias("payload"),
    )
    with scratch_scope():
        revisits = _find_revisits(captures, min_payload_bytes)
        responses = repartition_if_small(captures).join(
            revisits, ["id", "digest"], "left_anti"
        )
        records = responses.unionByName(revisits, allowMissingColumns=True)
        # Sort deterministically so that a retried task writes the same files.
        ordered = records.sortWithinPartitions("id", "digest", "url", "second")
        ordered.mapInArrow(writer.write, "file string").write.format("noop").mode(
            "append"
        ).save()
    folder.publish("_SUCCESS", b"")


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records of all ``.warc`` and ``.warc.gz`` files under a folder, streaming each file.

    Columns: ``file``, ``record_type``, ``record_id``, ``page_id``, ``url``, ``date``, ``payload_digest`` (base32
    SHA-1, recomputed from the payload for responses) and ``payload_bytes`` (responses only). ``payloads`` adds
    ``http_head`` and ``payload`` (responses only). A malformed or truncated file fails the read.
    """
    schema = StructType.fromDDL(
        _RECORD_COLUMNS + (", http_head binary, payload binary" if payloads else "")
    )
    files = (
        list_files(spark, input_dir)
        .where(col("file_path").rlike(r"\.warc(\.gz)?\z"))
        .select("file_path")
    )
    read_partition = partial(
        _read_files,
        folder_uri=Folder(spark, input_dir).uri,
        schema=to_arrow_schema(schema),
    )
    return repartition_files(files).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in the output of :func:`read_archives` to the response with the same payload digest.

    A revisit inherits the response's ``payload_bytes``, its ``payload`` if that column exists, and its page id as
    ``refers_to``. If several responses match, the one with the largest page id is used. Unmatched revisits keep
    their nulls.
    """
    original_col = unique_column_name(records, "original")
    inherited_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    materialized = materialize(
        records.withColumn("refers_to", lit(None).cast("bigint"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit)
    responses = materialized.where(~is_revisit)
    revisited = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    latest = F.max(struct("page_id", *inherited_cols)).alias(original_col)
    originals = materialize(revisited.groupBy("payload_digest").agg(latest))
    resolved = skew_join(revisits, originals, ["payload_digest"], "left").withColumns(
        {
            "refers_to": col(original_col)["page_id"],
            **{name: col(original_col)[name] for name in inherited_cols},
        }
    )
    return responses.unionByName(resolved.drop(original_col))


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, *, min_payload_bytes: int = 0
) -> None:
    """Rewrite the responses and revisits of all archives under a folder, such as several crawls, with payloads
    deduplicated. URLs, dates and HTTP heads are preserved; record and page ids are regenerated.

    An orphan revisit, whose response is in none of the archives, fails the job before any output is written.
    """
    with scratch_scope():
        records = resolve_revisits(
            with_surrogate_ids(read_archives(spark, input_dir), "number")
        )
        if (
            orphan := records.where(isnull("payload_bytes"))
            .select("record_id", "file")
            .first()
        ):
            raise ValueError(
                f"No archive has the payload that record {orphan.record_id} of {orphan.file} revisits."
            )
        column_mapping = {
            "id": "number",
            "payload": "payload",
            "captured_at": "date",
            "http_head": "http_head",
        }
        write_archives(
            records, output_dir, min_payload_bytes=min_payload_bytes, **column_mapping
        )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages, then read back each page's payload size, digest, record type and revisit target, if any."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _optional_column(column: str | None, data_type: str) -> Column:
    return (col(column) if column else lit(None)).try_cast(data_type)


def _find_revisits(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the headers of captures with a duplicate payload, each joined to the headers of its original."""
    eligible = captures.where(isnotnull("id") & (col("length") >= min_payload_bytes))
    # SHA-1 collisions exist on the web. A second hash prevents colliding payloads from being treated as duplicates.
    headers = materialize(
        eligible.withColumn("check", xxhash64("payload")).drop("payload")
    )
    originals = materialize(
        headers.groupBy("digest")
        .agg(
            F.max(struct("id", "url", "second", "check")).alias("original"),
            F.min("id").alias("least"),
        )
        .where(col("least") < _original_field("id"))
    )
    revisits = materialize(
        skew_join(headers, originals, ["digest"])
        .where(
            (col("id") != _original_field("id"))
            & (col("check") == _original_field("check"))
        )
        .drop("check", "least")
    )
    release(headers, originals)
    return revisits


def _original_field(field: str) -> Column:
    return col("original")[field]


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writes captures to WARC files. Record ids are deterministic UUIDs in a ``namespace`` unique to each write, so
    a revisit can reference its original without coordination between tasks.
    """

    folder_uri: str
    namespace: uuid.UUID
    second: int
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slice_batch(batch)
            for row in chunk.to_pylist()
        )
        row, file_counter = next(rows, None), count()
        while row:
            file_name = part_name(next(file_counter), ".warc.gz")
            with new_file(self.folder_uri, file_name) as file:
                file.write(self._info(file_name))
                bytes_written = 0
                while row and bytes_written < self.file_bytes:
                    bytes_written += file.write(self._capture(row))
                    row = next(rows, None)
            yield pa.record_batch({"file": [file_name]})

    def _info(self, file_name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(file_name),
            "WARC-Date": _format_warc_date(self.second),
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return encode_record(
            headers, b"software: platemart\r\nformat: WARC File Format 1.1\r\n"
        )

    def _capture(self, row: dict) -> bytes:
        digest = base64.b32encode(row["digest"]).decode()
        original = row["original"]
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(
                row["id"], row["url"], row["second"], digest
            ),
            "WARC-Date": _format_warc_date(row["second"]),
            "WARC-Target-URI": _format_target_uri(row["url"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": row["id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(
                    original["id"], original["url"], original["second"], digest
                ),
                "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
                "WARC-Refers-To-Date": _format_warc_date(original["second"]),
            }
        return encode_record(
            headers,
            (row["head"] or default_http_head(row["length"])) + (row["payload"] or b""),
        )

    def _record_id(self, *identity: object) -> str:
        return f"<{uuid.uuid5(self.namespace, repr(identity)).urn}>"


def _format_warc_date(epoch_seconds: int) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(epoch_seconds))


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with open_file(folder_uri, path) as file:
            stream = io.BufferedReader(file, SLICE_BYTES)
            records = read_records(
                gzip.open(stream) if path.endswith(".gz") else stream
            )
            for rows in _batch_records(path, records):
                yield pa.RecordBatch.from_pylist(rows, schema)


def _batch_records(
    path: str, records: Iterable[tuple[dict[str, str], bytes]]
) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for headers, block in records:
        if headers.get("warc-type") in ("response", "revisit"):
            rows.append(_record_to_row(path, headers, block))
            batch_bytes += len(block) + sum(map(len, headers.values()))
        if batch_bytes >= SLICE_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows


def _record_to_row(path: str, headers: dict[str, str], block: bytes) -> dict:
    http_head, payload = split_block(headers, block)
    row = {
        "file": path,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest", "")
        .upper()
        .removeprefix("SHA1:")
        or None,
        "http_head": http_head,
    }
    if row["record_type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        row |= {
            "payload_digest": digest,
            "payload_bytes": len(payload),
            "payload": payload,
        }
    return row
