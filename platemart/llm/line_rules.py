"""Quality rules: per-document text metrics and removal of boilerplate lines repeated across a host's documents.

Uses only built-in Spark expressions, so no rows are serialized to Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from platemart.llm.tables import read_table
from platemart.operators.columns import unique_column_name
from platemart.operators.joins import skew_join
from platemart.operators.sizing import repartition_if_small
from platemart.sources.scratch import materialize, materialize_all, release

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Any whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated five-word windows.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents and in more than
    ``max_line_percent`` of them. The percentage prevents a large host's popular articles from counting as boilerplate.

    A document that has lines removed is depleted if fewer than ``min_words`` words, or less than
    ``min_left_percent`` of its words, remain.
    """

    min_words: int = 10
    max_repeat_percent: float = 20
    max_line_documents: int = 10
    max_line_percent: float = 1
    min_left_percent: float = 20


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Compute text metrics, remove boilerplate lines, and flag the documents that pass the quality rules.

    Adds the columns of :func:`compute_text_metrics`; ``base_failed``, for texts that are too short or repetitive;
    ``n_removed_lines``, ``n_removed_words`` and ``clean_text``; ``depleted``; and ``kept``, if neither flag is set.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers. Documents with identical text
    count once, so duplicates never cause a line to be treated as boilerplate. A null text has no words, fails,
    and stays null. Documents with a null host are grouped as one host. The id may be null or duplicated. Runtime is
    near linear in text length.
    """
    content_hash_col, boilerplate_col, metrics_col = (
        unique_column_name(documents, prefix)
        for prefix in ("content", "boilerplate", "measures")
    )
    hashed = repartition_if_small(documents).withColumn(
        content_hash_col, xxhash64(host, text)
    )
    texts = hashed.select(id, content_hash_col, xxhash64(host), text).toDF(
        "id", "content", "host", "text"
    )
    boilerplate = _boilerplate(texts, rules).select(struct("*").alias(boilerplate_col))
    join_condition = col(id).eqNullSafe(col(boilerplate_col)["id"]) & (
        col(content_hash_col) == col(boilerplate_col)["content"]
    )
    # Compute metrics before the join so text is shuffled only if the caller selects it. The hash join avoids a sort.
    with_metrics = hashed.withColumn(metrics_col, compute_text_metrics(col(text)))
    with_metrics = with_metrics.join(
        boilerplate.hint("shuffle_hash"), join_condition, "left"
    )

    n_words = col(metrics_col)["n_words"]
    removed_positions = col(boilerplate_col)["places"]
    n_removed = coalesce(col(boilerplate_col)["n_words"], lit(0))
    n_remaining = n_words - n_removed
    too_repetitive = (
        100 * col(metrics_col)["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | too_repetitive
    depleted = (n_removed > 0) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_left_percent * n_words)
    )
    output_columns = {
        **{name: col(metrics_col)[name] for name in METRIC_COLUMNS},
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(removed_positions), lit(0)).cast(
            "bigint"
        ),
        "n_removed_words": n_removed,
        "clean_text": when(removed_positions.isNull(), col(text)).otherwise(
            _remove_lines(col(text), removed_positions)
        ),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return with_metrics.withColumns(output_columns).drop(
        content_hash_col, boilerplate_col, metrics_col
    )


def filter_by_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the documents that pass :func:`apply_quality_rules`, with their original columns and boilerplate removed."""
    projected = documents.select(id, text, host, struct("*")).toDF(
        "doc_id", "text", "source", "row"
    )
    evaluated = apply_quality_rules(projected, rules)
    # A plain filter would be pushed down below the metrics projection and recompute it for every metric it references.
    passing = evaluated.select(
        "row", explode(when(col("kept"), array("clean_text"))).alias("text")
    )
    return passing.select(col("row").withField(text, col("text")).alias("row")).select(
        "row.*"
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, all 0 for null text. Words are separated by ASCII whitespace.

    The counts are ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters among ``#*$%&|<>``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; and ``n_repeat_words``, words inside any
    five-word window that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(lines, _count_duplicates),
            _let(_window_hashes(words), _count_words_in_repeated_windows),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, counts)
            )
        )

    return _let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_metrics)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, counts of removed per-source boilerplate, and quality flags."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def _boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(id, content, places, n_words)`` for each document with boilerplate lines. Shuffles hashes, not text."""
    lines = materialize(_hash_lines(texts))
    n_documents = count_distinct("content")
    line_counts = lines.groupBy("host", "line").agg(n_documents.alias("documents"))
    repeated_lines, host_counts = materialize_all(
        line_counts.filter(col("documents") > rules.max_line_documents),
        lines.groupBy("host").agg(n_documents.alias("host_documents")),
    )
    is_boilerplate = 100 * col("documents") > rules.max_line_percent * col(
        "host_documents"
    )
    boilerplate_lines = materialize(
        skew_join(repeated_lines, host_counts, ["host"])
        .filter(is_boilerplate)
        .select("host", "line")
    )
    boilerplate_by_document = materialize(
        skew_join(lines, boilerplate_lines, ["host", "line"], "left_semi")
        .groupBy("id", "content")
        .agg(collect_set(struct("place", "n_words")).alias("lines"))
        .select(
            "id",
            "content",
            col("lines.place").alias("places"),
            _array_sum(col("lines.n_words")).alias("n_words"),
        )
    )
    release(lines, repeated_lines, host_counts, boilerplate_lines)
    return boilerplate_by_document


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position (``place``), normalized-text hash and word count."""
    lines = texts.select(
        "id", "content", "host", posexplode(split("text", "\n")).alias("place", "raw")
    )
    normalized = regexp_replace(
        trim(regexp_replace(lower("raw"), _IRREGULAR_WHITESPACE_PATTERN, " ")),
        "[0-9]+",
        "0",
    )

    def summarize_line(line: Column) -> Column:
        n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        return when(
            line != "",
            array(struct(xxhash64(line).alias("line"), n_words.alias("n_words"))),
        )

    return lines.select(
        "id", "content", "host", "place", inline(_let(normalized, summarize_line))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    return _let(split(text, "\n"), join_remaining_lines)


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: xxhash64(
            word, *(words[i + n] for n in range(1, _WINDOW_WORDS))
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once. Sorting makes equal hashes adjacent."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_WINDOW_WORDS)
        return _array_sum(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0,
        _let(
            _let(sort_array(indexed_windows), find_repeated_starts), count_covered_words
        ),
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]
