"""Detection and redaction of personal data (PII), without a shuffle.

Regular expressions match fixed formats. A conditional random field uses word shape and context to detect the rest: names,
street addresses, local phone numbers, identity numbers, secrets, and card numbers adjacent to other digits.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from platemart.llm.batches import with_arrow_columns
from platemart.llm.personal_examples import generate_seed_examples
from platemart.llm.personal_patterns import PATTERN_KINDS, is_plausible, pattern_spans
from platemart.llm.span_tagger import Span, SpanTagger
from platemart.llm.tables import read_table
from platemart.operators.sizing import repartition_if_small

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SLICE_BYTES = 2**18


def fit_tagger(examples: DataFrame, max_text_bytes: int = 4 * 2**20) -> SpanTagger:
    """Train a tagger on a small table of ``text`` and ``spans``, such as :func:`generate_seed_examples` or a superset.

    Raises ``ValueError`` if the total text exceeds ``max_text_bytes``. Null texts, null spans and spans with a null
    field are skipped. Duplicate rows carry more weight. A tagger trained without spans predicts none.
    """
    examples = examples.select("text", "spans").filter(length("text") > 0)
    if (examples.agg(F.sum(octet_length("text"))).first()[0] or 0) > max_text_bytes:
        raise ValueError(f"The examples have more than {max_text_bytes} bytes of text.")
    table = examples.toArrow().sort_by("text")
    spans = [
        [span for span in row_spans or [] if span and None not in span.values()]
        for row_spans in table["spans"].to_pylist()
    ]
    return SpanTagger(table["text"].combine_chunks(), spans)


def find_personal_data(
    documents: DataFrame, tagger: SpanTagger | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (regex matches merged with the tagger's predictions).

    Each span has a ``kind`` and character offsets ``start`` and ``end`` (exclusive). Spans are sorted by start, then
    by kind: email, ip, card, phone, then others. The default tagger is trained on :func:`generate_seed_examples`. Null
    and empty texts have no spans. Runtime is linear in text length.
    """
    tagger_broadcast = _broadcast_tagger(documents.sparkSession, tagger)
    schema = f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    return with_arrow_columns(
        repartition_if_small(documents),
        lambda texts: _find_spans(texts, tagger_broadcast.value),
        schema,
        text,
        slice_bytes=_SLICE_BYTES,
    )


def redact_personal_data(
    documents: DataFrame, tagger: SpanTagger | None = None, *, text: str = "text"
) -> DataFrame:
    """Replace each :func:`find_personal_data` span with a placeholder for its kind, such as ``[EMAIL]``. Adds no columns.

    Overlapping spans are merged and take the first span's kind. All other text is unchanged, and null stays null.
    """
    tagger_broadcast = _broadcast_tagger(documents.sparkSession, tagger)

    def redact(texts: pa.Array) -> list:
        return [
            list(
                map(
                    _redact_text,
                    texts.to_pylist(),
                    _find_spans(texts, tagger_broadcast.value)[1],
                )
            )
        ]

    return with_arrow_columns(
        repartition_if_small(documents),
        redact,
        f"`{text}` string",
        text,
        slice_bytes=_SLICE_BYTES,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of the matches, and all spans as ``kind:start:end``."""
    with_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    digest = sha2(_format_spans("pattern_spans"), 256).alias("base_sha256")
    return with_spans.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def _broadcast_tagger(spark: SparkSession, tagger: SpanTagger | None) -> Broadcast:
    return spark.sparkContext.broadcast(
        tagger or fit_tagger(generate_seed_examples(spark))
    )


def _find_spans(
    texts: pa.Array, tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    strings = texts.fill_null("").to_pylist()
    regex_spans = [sorted(pattern_spans(text), key=_span_sort_key) for text in strings]
    predicted_spans: dict[int, list[Span]] = {}
    for row_index, span in tagger.tag(texts):
        if is_plausible(span.kind, strings[row_index][span.start : span.end]):
            predicted_spans.setdefault(row_index, []).append(span)
    return regex_spans, [
        (
            _merge_spans(row_spans, predicted_spans[i])
            if i in predicted_spans
            else row_spans
        )
        for i, row_spans in enumerate(regex_spans)
    ]


def _merge_spans(regex_spans: list[Span], predicted_spans: list[Span]) -> list[Span]:
    """Return all regex spans plus any predicted spans that they do not fully cover."""
    coverage_mask = bytearray(max(span.end for span in regex_spans + predicted_spans))
    for span in regex_spans:
        coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(
        regex_spans
        + [
            span
            for span in predicted_spans
            if 0 in coverage_mask[span.start : span.end]
        ],
        key=_span_sort_key,
    )


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, (*PATTERN_KINDS, span.kind).index(span.kind)


def _redact_text(text: str | None, spans: Iterable[Span]) -> str | None:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]]) if parts else text


def _count_pattern_spans(kind: str) -> Column:
    return size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
        "bigint"
    )


def _format_spans(spans: str) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
