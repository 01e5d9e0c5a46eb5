"""Score texts for toxicity with a convolutional classifier, and flag them using per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from platemart.llm.batches import with_arrow_columns
from platemart.llm.tables import read_table
from platemart.llm.text_cnn import NetworkConfig, TextCnn
from platemart.llm.training import (
    Fold,
    SampleLimits,
    binary_labels,
    sample_labelled_documents,
    select_predictions,
)
from platemart.operators.joins import skew_join
from platemart.operators.sizing import repartition_if_small, materialize_for_broadcast
from platemart.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7
HELD_OUT = Fold(modulus=3, remainder=1)
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    bound: SampleLimits = SampleLimits(),
    shape: NetworkConfig = NetworkConfig(),
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> TextCnn:
    """Train on a sample of the labelled documents, limited by ``bound``. The text is the only feature.

    Null labels and ids are ignored, texts are deduplicated, and an id with conflicting labels is treated as toxic.
    With no training data, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        documents.select(id, text).toDF("id", "text"),
        binary_labels(labels, id, label),
        bound,
    )
    return TextCnn(shape).fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy()
    )


def score_toxicity(
    documents: DataFrame, model: TextCnn, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1. Texts are never truncated, and nulls are scored as empty text."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        repartition_if_small(documents),
        lambda texts: [broadcast_model.value.score(texts)],
        "score double",
        text,
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    *,
    min_per_label: int = 20,
    id: str = "doc_id",
    language: str = "lang",
    label: str = "toxic",
) -> DataFrame:
    """Return the ``threshold``, in steps of 0.01, that maximises F1 over each language's labelled rows.

    Ties go to the threshold closest to the default. Null languages are omitted, as are those with fewer than
    ``min_per_label`` rows of either label. Scores are binned before the shuffle, so each language is reduced to at
    most 100 rows.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    binned = (
        scored.select(id, language, score_bin).toDF("id", "language", "step").dropna()
    )
    bin_counts = (
        binned.join(binary_labels(labels, id, label), "id")
        .groupBy("language", "step")
        .agg(
            struct(F.sum("label").alias("toxic"), count("*").alias("rows")).alias(
                "counts"
            )
        )
        .groupBy("language")
        .agg(
            map_from_entries(collect_list(struct("step", "counts"))).alias("histogram")
        )
        .select(
            "language",
            "histogram",
            explode(sequence(lit(0), lit(_THRESHOLD_STEPS - 1))).alias("step"),
        )
        .select(
            "language",
            "step",
            try_element_at("histogram", col("step").cast("bigint")).alias("counts"),
        )
    )
    lang_window = Window.partitionBy("language")
    cumulative_window = Window.partitionBy("language").orderBy(desc("step"))
    n_toxic = F.sum("counts.toxic")
    n_rows = F.sum("counts.rows")
    f1 = try_divide(
        2 * n_toxic.over(cumulative_window),
        n_rows.over(cumulative_window) + n_toxic.over(lang_window),
    )
    threshold = (col("step") / _THRESHOLD_STEPS).alias("threshold")
    ranking_key = struct(f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold).alias(
        "merit"
    )
    n_minority = least(
        n_toxic.over(lang_window), n_rows.over(lang_window) - n_toxic.over(lang_window)
    ).alias("rarer_label")
    candidates = bin_counts.select("language", ranking_key, n_minority).filter(
        col("rarer_label") >= min_per_label
    )
    return candidates.groupBy(col("language").alias(language)).agg(
        F.max("merit")["threshold"].alias("threshold")
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, *, language: str = "lang"
) -> DataFrame:
    """Add the language's ``threshold``, falling back to the default, and ``flagged`` (``score >= threshold``)."""
    joined = skew_join(
        scored.drop("threshold"),
        materialize_for_broadcast(thresholds),
        [language],
        "left",
    )
    with_threshold = joined.withColumn(
        "threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD))
    )
    return with_threshold.withColumn("flagged", col("score") >= col("threshold"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document. ``predicted`` uses the default threshold and ``flagged`` uses the per-language one.

    Labels in the holdout fold, a third of the documents, are excluded from both training and calibration.
    """
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~HELD_OUT.holds("doc_id")
    )
    model = fit_toxicity_model(documents, train_labels)
    scored = materialize(
        score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    flagged = flag_toxic(scored, calibrate_thresholds(scored, train_labels))
    return select_predictions(
        flagged, HELD_OUT, DEFAULT_THRESHOLD, "threshold", "flagged"
    )
