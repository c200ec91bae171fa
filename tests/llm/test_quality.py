"""Test the ordinal quality model: fitting, holdout accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_binary_array,
    create_docs_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from viewtrail.llm import quality, queries
from viewtrail.llm.feature_selection import compute_feature_scales
from viewtrail.llm.ordinal import fit_ordinal
from viewtrail.llm.text_features import CooMatrix, extract_hashed_features
from viewtrail.sources.inputs import read_input

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_values = rng.exponential(1, 20_000)
    ratings = np.array([1, 2, 3, 5])[
        np.digitize(2 * feature_values + rng.logistic(size=20_000), [0.5, 2, 4])
    ]
    features = CooMatrix(
        20_000, np.arange(20_000), np.zeros(20_000, int), feature_values
    )
    model = fit_ordinal(features, ratings, scales=np.ones(2), penalty=0.0)
    assert model.weights == pytest.approx([2, 0], abs=0.1)
    assert model.thresholds == pytest.approx([0.5, 2, 4], abs=0.15)
    tail_probs = model.tail_probabilities(features)
    assert (np.diff(tail_probs) <= 0).all()
    assert model.expected_grades(tail_probs).mean() == pytest.approx(
        ratings.mean(), abs=0.02
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "end end", "end, Start!", "start 12", ""]
    batch_features = extract_hashed_features(to_binary_array(texts), 20)
    for row_index, text in enumerate(texts):
        expected = extract_hashed_features(to_binary_array([text]), 20)
        actual = batch_features.where(batch_features.rows == row_index)
        assert sorted(zip(expected.columns, expected.values)) == sorted(
            zip(actual.columns, actual.values)
        )


def test_selects_only_features_significantly_associated_with_grade(spark):
    uniform_feature, informative_feature, rare_feature = range(3)
    rows = [(grade, uniform_feature, 1.0) for grade in (0.0, 1.0, 2.0)] * 100
    rows += [(1.0, informative_feature, 1.0)] * 50 + [(0.0, rare_feature, 1.0)] * 2
    features_df = spark.createDataFrame(rows, "grade double, feature int, value float")
    (selected,) = compute_feature_scales(
        features_df, {0.0: 100, 1.0: 100, 2.0: 100}, min_ratio=2
    ).collect()
    g_statistic = 2 * 50 * np.log(2)
    assert selected.feature == informative_feature
    assert selected.scale == pytest.approx(
        np.log(51) * (g_statistic / (g_statistic + 10)) ** 2
    )


def test_model_is_independent_of_partitioning(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_documents(spark, data_dir)
    baseline_model, repartitioned_model = (
        queries.quality_model(spark, df, data_dir) for df in (docs, docs.repartition(7))
    )
    assert all(map(np.array_equal, baseline_model, repartitioned_model))


def test_model_predicts_class_priors_without_informative_features(spark):
    docs = create_docs_df(spark, [(1, "same"), (2, "same"), (3, None), (4, "")])
    ratings_df = spark.createDataFrame([(1, 0), (2, 2), (3, 2), (4, 2)], RATINGS_SCHEMA)
    scored_df = quality.score_quality(docs, quality.fit_quality_model(docs, ratings_df))
    assert [row.tail_probability for row in scored_df.collect()] == pytest.approx(
        [0.75] * 4, abs=0.01
    )


def test_accuracy_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = queries.read_documents(spark, data_dir)
    ratings_df = quality.grades_from_labels(read_input(spark, data_dir, "labels"))
    is_held_out = F.col("doc_id") % 4 == 0
    model = quality.fit_quality_model(docs, ratings_df.where(~is_held_out))
    scored_df = quality.score_quality(docs.where(is_held_out), model).join(
        ratings_df, "doc_id"
    )
    means_by_grade = (
        scored_df.toPandas().groupby("grade")[["kept", "expected_grade"]].mean()
    )
    assert means_by_grade.kept[quality.CLEAN] > 0.99
    assert means_by_grade.kept[quality.TOXIC] < 0.15
    assert means_by_grade.kept[quality.JUNK] < 0.01
    assert means_by_grade.expected_grade.tolist() == pytest.approx([0, 1, 2], abs=0.2)


def test_grade_is_null_only_when_required_label_is_null(spark):
    labels = [(0, 0, None), (1, 1, 1), (2, 1, 0), (3, 1, None), (4, None, 0)]
    grades_df = quality.grades_from_labels(
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert [
        grade for _, grade in collect_sorted_tuples(grades_df, "doc_id", "grade")
    ] == [0, 1, 2, None, None]


def test_handles_edge_case_rows_and_ratings(spark):
    # The junk text is synthetic.
    labeled_rows = [
        (100 + i, "BUY!! NOW!!" if i % 2 else f"a calm line {i}") for i in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *labeled_rows,
        labeled_rows[0],
        (None, "a calm line"),
    ]
    grades = [(100 + i, 0 if i % 2 else 2) for i in range(40)]
    ratings_df = spark.createDataFrame(
        [*grades, (101, 2), (102, None), (None, 1), (999, 1)], RATINGS_SCHEMA
    )
    docs = create_docs_df(spark, rows)
    model = quality.fit_quality_model(docs, ratings_df, max_rows=30)
    assert model.grades.tolist() == [0, 2]
    scored_df = quality.score_quality(docs, model)
    assert scored_df.where("tail_probability BETWEEN 0 AND 1").count() == len(rows)
    assert (
        scored_df.where(
            "doc_id BETWEEN 100 AND 139 AND kept = (doc_id % 2 = 1)"
        ).count()
        == 0
    )
    filtered_df = quality.filter_quality_documents(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        scored_df.where("kept"), "doc_id"
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 2)], (2.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = create_docs_df(spark, [(1, "text")])
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert tuple(quality.score_quality(docs, model).first())[1:] == expected


def test_empty_input(spark):
    docs = create_docs_df(spark, [])
    model = quality.fit_quality_model(
        docs, spark.createDataFrame([(1, 2)], RATINGS_SCHEMA)
    )
    assert quality.score_quality(docs, model).count() == 0
