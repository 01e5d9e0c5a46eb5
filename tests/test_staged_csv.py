"""Test reading and listing staged files. The malformed files here are synthetic test data."""

from __future__ import annotations

import gzip
import io
import math
import os
import random
from datetime import datetime, timezone

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from platemart.sources import csv_records
from platemart.sources.stage import list_files, staged_files
from platemart.sources.staged_csv import read_records
from tests.support import row_multiset, get_physical_plan, collect_tuples, write_files

EDGE_CASE_PATHS = [
    "a b/é+%20[1].csv",
    "day=1/x{y}*.csv",
    "deep/er/and/deeper/z.csv",
    "top.csv",
]


@pytest.fixture(scope="module")
def schema(spark):
    return StructType.fromDDL("a string, b string, c string")


def reference_records(text: str) -> list[list | str]:
    """Parse CSV one character at a time, returning each non-header record's fields, or its raw text if malformed."""
    records, pos = [], 0

    def at_record_end() -> bool:
        return pos == len(text) or text.startswith(("\n", "\r\n"), pos)

    while pos < len(text):
        if at_record_end():
            pos += 1
            continue
        fields, is_valid, start = [], True, pos
        while True:
            quoted, unquoted = None, ""
            if text.startswith('"', pos):
                quoted, pos = "", pos + 1
                while pos < len(text) and (
                    text[pos] != '"' or text.startswith('""', pos)
                ):
                    quoted, pos = quoted + text[pos], pos + (
                        2 if text[pos] == '"' else 1
                    )
                is_valid, pos = is_valid and pos < len(text), min(pos + 1, len(text))
            while not at_record_end() and text[pos] != ",":
                unquoted, pos = unquoted + text[pos], pos + 1
            is_valid = is_valid and not (quoted is not None and unquoted)
            value = (unquoted or None) if quoted is None else quoted
            fields.append(None if value == "\\N" else value)
            if at_record_end():
                break
            pos += 1
        records.append(fields if is_valid and len(fields) == 3 else text[start:pos])
    return records[1:]


def random_file(rng: random.Random, n_records: int, corruption_rate: float) -> str:
    def make_field() -> str:
        tokens = ["x", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", "\\N", "#", "\0"]
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        needs_quotes = (
            text.startswith('"') or set(text) & set(",\r\n") or rng.random() < 0.2
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes and rng.random() >= corruption_rate
            else text
        )

    lines = [
        ",".join(make_field() for _ in range(3)) + rng.choice(["\n", "\r\n", "\n\r\n"])
        for _ in range(n_records)
    ]
    return (
        rng.choice(["", "\n"]) + "".join(lines) + rng.choice(["", "x,y,z", 'x,y,"z"'])
    )


def expected_rows(files: dict[str, str]) -> list[tuple]:
    rows = []
    for path, text in files.items():
        records = reference_records(text)
        loadable = all(isinstance(record, list) for record in records)
        for position, record in enumerate(records, 1):
            content = (
                (record, None, None, None)
                if isinstance(record, str)
                else (None, *record)
            )
            rows.append(
                (path, position, 1, isinstance(record, str), loadable, *content)
            )
    return rows


@pytest.fixture
def read(spark, schema, tmp_path):
    """Return a function that writes files to the staging directory and then reads every file in it."""
    return lambda files, **options: read_records(
        staged_files(spark, write_files(tmp_path, files)), schema, **options
    )


@pytest.mark.parametrize("split_bytes", [10**6, 1])
@pytest.mark.parametrize("start", ["", "\ufeff", "\ufeff\r\n"])
def test_parses_csv_dialect(read, start, split_bytes):
    valid_text = '"head\ner"\n\n,\\N,""\r\n"q ""z"", w","b\\", p \n"x\r\ny","\\N",a"b\n'
    text = valid_text + '1,2\n1,2,3,4\n"a"b,2,3\n \n1,2,"3\n4,5,6'
    records_df = read({"f.csv": start + text}, split_bytes=split_bytes)
    assert row_multiset(
        records_df.select("position", "record", "a", "b", "c")
    ) == row_multiset(
        [
            (1, None, None, None, ""),
            (2, None, 'q "z", w', "b\\", " p "),
            (3, None, "x\r\ny", None, 'a"b'),
            (4, "1,2", None, None, None),
            (5, "1,2,3,4", None, None, None),
            (6, '"a"b,2,3', None, None, None),
            (7, " ", None, None, None),
            (8, '1,2,"3\n4,5,6', None, None, None),
        ]
    )


@pytest.mark.parametrize("split_bytes", [10**6, 300, 13])
def test_split_and_unsplit_files_match_reference_parser(read, split_bytes):
    rng = random.Random(split_bytes)
    files = {
        f"{i}.csv": random_file(
            rng, rng.choice([0, 1, 5, 40]), rng.choice([0, 0, 0.02, 0.3])
        )
        for i in range(120)
    }
    assert row_multiset(read(files, split_bytes=split_bytes)) == row_multiset(
        expected_rows(files)
    )


@pytest.mark.parametrize("split_bytes", [10**7, 500_000])
def test_reads_field_spanning_multiple_splits(read, split_bytes):
    value = 'say "hi",\n' * 300_000
    records_df = read(
        {"f.csv": 'h\n1,"' + value.replace('"', '""') + '",3\n4,5,6\n'},
        split_bytes=split_bytes,
    )
    assert row_multiset(records_df.select("a", "b", "c")) == row_multiset(
        [("1", value, "3"), ("4", "5", "6")]
    )


def test_text_after_unclosed_quote_is_preserved_and_chunked_independently_of_split_size(
    read,
):
    malformed_tail = '1,2,"3\n' + "4,é東🍜,6\n" * 250_000
    unsplit_rows, split_rows = (
        read({"f.csv": f"h\n1,2,3\n{malformed_tail}"}, split_bytes=size)
        .orderBy("position", "chunk")
        .collect()
        for size in (10**7, 300_000)
    )
    valid_row, *chunks = unsplit_rows
    assert unsplit_rows == split_rows and (valid_row.malformed, valid_row.loadable) == (
        False,
        False,
    )
    assert [row.chunk for row in chunks] == [1, 2, 3, 4] and "".join(
        row.record for row in chunks
    ) == malformed_tail


def test_oversized_record_is_streamed_in_chunks(monkeypatch):
    for name, size in {
        "CHUNK_BYTES": 16,
        "MAX_RECORD_BYTES": 100,
        "_BLOCK_BYTES": 10,
    }.items():
        monkeypatch.setattr(csv_records, name, size)
    record = b'1,2,"' + b"line\n" * 1000 + b'"'
    file = io.BytesIO(record + b"\n4,5,6")
    chunks = iter(csv_records.CsvSplit(file, 3, 0, math.inf, False))
    first = next(chunks)
    assert first.malformed and file.tell() < 200
    *middle, last = chunks
    assert b"".join(chunk.text for chunk in (first, *middle)) == record and last == (
        b"4,5,6",
        False,
        1,
    )


def test_reads_mixed_gzip_and_uncompressed_files(read, tmp_path):
    text = 'h\n1,"two\nlines",3\n'
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = read({"plain.csv": text}, split_bytes=5)
    assert row_multiset(records_df.select("file_path", "b")) == row_multiset(
        [("packed.csv.gz", "two\nlines"), ("plain.csv", "two\nlines")]
    )


@pytest.mark.parametrize("split_bytes", [10**6, 2])
def test_records_are_parsed_once_and_not_shuffled(read, split_bytes):
    plan = get_physical_plan(read({"f.csv": "h\n1,2,3"}, split_bytes=split_bytes))
    assert (
        "Exchange" not in plan[: plan.index("MapInArrow")]
        and plan.count("from_csv") == 1
    )


def test_special_character_and_hidden_paths_are_read_and_preserved(
    spark, schema, tmp_path
):
    paths = [*EDGE_CASE_PATHS, "_b.csv", ".c.csv", "_late/d.csv"]
    stage_dir = write_files(tmp_path / "st age[0]", dict.fromkeys(paths, "h\n1,2,3"))
    assert sorted(
        row.file_path
        for row in read_records(staged_files(spark, stage_dir), schema).collect()
    ) == sorted(paths)
    for file_path in (f"{stage_dir}/{paths[0]}", f"{stage_dir}/.c.csv"):
        assert collect_tuples(
            read_records(staged_files(spark, file_path), schema).select(
                "file_path", "c"
            )
        ) == [(file_path, "3")]


def test_file_listing_is_parallel_even_with_more_cores_than_directories(
    spark, tmp_path, monkeypatch
):
    stage_dir = write_files(
        tmp_path, {f"incoming/{day}/{i}.csv": "" for day in range(6) for i in range(5)}
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    # Each listing task writes its entries to a separate file.
    assert (
        sorted(
            row_multiset(
                list_files(spark, stage_dir).select(input_file_name())
            ).values()
        )
        == [5] * 6
    )


def test_manifest_lists_all_files_with_byte_size_and_mtime_truncated_to_seconds(
    spark, tmp_path
):
    marker_paths = ["_SUCCESS", ".upload/x.csv", "a b/y.csv._COPYING_"]
    nested_paths = [f"many/{i}/f.csv" for i in range(100)]
    files = {
        **dict.fromkeys(EDGE_CASE_PATHS + marker_paths + nested_paths, "é"),
        "empty.csv": "",
    }
    stage_dir = write_files(tmp_path / "st age%41", files)
    os.mkdir(f"{stage_dir}/no files")
    mtime = datetime(2024, 5, 7, 8, 9, 10, 900_000, timezone.utc)
    for path in files:
        os.utime(f"{stage_dir}/{path}", (mtime.timestamp(),) * 2)
    expected_mtime = mtime.replace(microsecond=0, tzinfo=None)
    assert row_multiset(list_files(spark, stage_dir)) == row_multiset(
        (path, len(text.encode()), expected_mtime) for path, text in files.items()
    )
    data_files_df = staged_files(spark, stage_dir, skip_markers=True)
    assert {row.file_path for row in data_files_df.collect()} == files.keys() - set(
        marker_paths
    )
