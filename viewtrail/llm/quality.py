"""Score documents with an ordinal quality model and filter them by tail probability.

The model is trained on a bounded sample of the rated documents, with feature extraction and
selection done in Spark. The number of hashed features fixes the model's size, so it is broadcast,
and scoring takes a single pass over the corpus with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.feature_selection import compute_feature_scales
from viewtrail.llm.ordinal import OrdinalModel, fit_ordinal
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import Batches, slice_batches, map_batches
from viewtrail.llm.text_features import CooMatrix, extract_hashed_features
from viewtrail.sources.store import Store

JUNK, TOXIC, CLEAN = range(3)

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 20_000

_ENTRY_SCHEMA = "doc_id long, grade double, feature int, value float"
_SLICE_BYTES = 1 << 20


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to JUNK, TOXIC (well written but toxic) or CLEAN.

    The grade is null if a flag it depends on is null.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.3,
    min_ratio: float = 4.5,
) -> OrdinalModel:
    """Train a model on the ``grade`` of each ``doc_id`` in ``ratings``, with any number of grades.

    The training set is at most ``max_rows`` rated documents, sampled by a hash of their id. Only
    the features that :func:`compute_feature_scales` selects using ``min_ratio`` are collected to
    the driver. Ratings with a null grade or no matching document are ignored, and a document with
    several ratings uses its lowest grade. If only one grade occurs, the model always predicts it.
    ``penalty`` is passed to :func:`fit_ordinal`.
    """
    scales = np.zeros(1 << FEATURE_BITS)
    with Store.temporary(docs.sparkSession) as store:
        sample = stage(_sample_rated_documents(docs, ratings, max_rows), store)
        doc_ids, grades = _collect_sorted_columns(sample, "doc_id", "grade")
        grade_counts = Counter(grades.tolist())
        if len(grade_counts) < 2:
            return OrdinalModel(grades[:1], np.empty(0), np.zeros_like(scales))
        entries = stage(_extract_feature_entries(docs, sample), store)
        selected_features = stage(
            compute_feature_scales(entries, grade_counts, min_ratio), store
        )
        entry_doc_ids, columns, values, entry_scales = _collect_sorted_columns(
            entries.join(F.broadcast(selected_features), "feature"),
            "doc_id",
            "feature",
            "value",
            "scale",
        )
    scales[columns] = entry_scales
    features = CooMatrix(
        len(doc_ids), np.searchsorted(doc_ids, entry_doc_ids), columns, values
    )
    return fit_ordinal(features, grades, scales, penalty)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every input row, including rows with a null or duplicate id.

    Returns ``doc_id``, ``expected_grade``, the ``tail_probability`` that the grade is at least
    ``min_grade``, and ``kept``, which is true if that probability reaches ``min_probability``.

    An empty text has no features, so its distribution depends only on the model's thresholds. A
    model trained on no ratings returns null for both scores and keeps every document.
    """
    prediction = _predict_quality(docs.sparkSession, model, min_grade)
    scored = docs.select(documents.doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored.withColumn(
        "kept", _meets_threshold(F.col("tail_probability"), min_probability)
    )


def filter_quality_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    prediction = _predict_quality(docs.sparkSession, model, min_grade)
    return docs.where(_meets_threshold(prediction["tail_probability"], min_probability))


def _meets_threshold(tail_probability: Column, min_probability: float) -> Column:
    return F.coalesce(tail_probability >= min_probability, F.lit(True))


def _sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, max_rows: int
) -> DataFrame:
    min_grades = ratings.groupBy(documents.doc_id()).agg(
        F.min("grade").cast("double").alias("grade")
    )
    return (
        min_grades.dropna()
        .join(docs.select(documents.doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def _extract_feature_entries(docs: DataFrame, sample: DataFrame) -> DataFrame:
    texts = docs.select(documents.doc_id(), documents.text_bytes())
    examples = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "grade")
    return map_batches(
        examples.agg(F.min("text").alias("text")), _featurise, _ENTRY_SCHEMA
    )


def _featurise(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        features = extract_hashed_features(batch["text"], FEATURE_BITS)
        doc_rows = batch.drop_columns("text").take(features.rows)
        entries = doc_rows.append_column(
            "feature", pa.array(features.columns.astype(np.int32))
        )
        yield entries.append_column(
            "value", pa.array(features.values.astype(np.float32))
        )


def _collect_sorted_columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    """Collect columns as NumPy arrays, sorted so the order doesn't depend on partitioning."""
    table = df.select(*names).toArrow().sort_by([(name, "ascending") for name in names])
    return [column.to_numpy() for column in table.columns]


def _predict_quality(
    spark: SparkSession, model: OrdinalModel, min_grade: float
) -> Column:
    """Return a struct column with the expected grade and the tail probability."""
    return_type = "struct<expected_grade: double, tail_probability: double>"
    if not len(model.grades):
        return F.lit(None).cast(return_type)
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    grade_index = int(np.searchsorted(model.grades, min_grade))

    @F.arrow_udf(return_type)
    def predict_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = OrdinalModel(*broadcast_model.value)
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            tails = worker_model.tail_probabilities(
                extract_hashed_features(batch["text"], FEATURE_BITS)
            )
            tail = (
                tails[:, grade_index]
                if grade_index < tails.shape[1]
                else np.zeros(len(tails))
            )
            predictions = {
                "expected_grade": worker_model.expected_grades(tails),
                "tail_probability": tail,
            }
            yield pa.record_batch(predictions).to_struct_array()

    return predict_udf(documents.text_bytes())
