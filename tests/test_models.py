"""Test model quality on holdout data, computing metrics independently of the models' evaluators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_results_equal,
    get_single_row,
    collect_sorted_rows,
    values,
)
from tests.samples import create_clean_events_df, make_event
from viewtrail.models import clicks, segments, viewers
from viewtrail.models.classifier import evaluate_accuracy, is_holdout, evaluate_ranking
from viewtrail.models.layout import repartition_deterministically
from viewtrail.operators.sessions import find_sessions
from viewtrail.queries import derived
from viewtrail.runtime import materialize
from viewtrail.sources.inputs import (
    earliest_ingest_ts,
    latest_ingest_ts,
    read_bronze,
    read_input,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sessions(spark, data_dir):
    return materialize(derived.derive_session_fact(spark, data_dir))


@pytest.fixture(scope="module")
def features(spark, data_dir, sessions):
    bronze_df = read_bronze(spark, data_dir)
    start_ts = earliest_ingest_ts(bronze_df)
    end_ts = latest_ingest_ts(bronze_df)
    return materialize(viewers.build_viewer_features(sessions, start_ts, end_ts))


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return read_input(spark, data_dir, "viewer_labels")


def collect_holdout(predictions_df, label_col: str) -> pd.DataFrame:
    return predictions_df.where("is_holdout").dropna(subset=[label_col]).toPandas()


def assert_classifier_quality(
    predictions_df, label_col: str, probability_col: str, calibration: float
) -> None:
    holdout_pdf = collect_holdout(predictions_df, label_col)
    positive_scores, negative_scores = (
        holdout_pdf[holdout_pdf[label_col] == label][probability_col].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert holdout_pdf[probability_col].mean() == pytest.approx(
        holdout_pdf[label_col].mean(), abs=calibration
    )
    reported_metrics = get_single_row(
        evaluate_ranking(predictions_df, label_col, probability_col)
    )
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)


def test_auc_distinguishes_nearly_equal_probabilities(awkward_spark):
    predictions_df = awkward_spark.range(100).selectExpr(
        "true is_holdout", "int(id > 29) y", ".5 + id * 1e-12 p"
    )
    assert (
        get_single_row(evaluate_ranking(predictions_df, "y", "p"))["area_under_roc"]
        == 1
    )


def test_small_training_set_uses_multiple_partitions(spark):
    assert (
        repartition_deterministically(spark.range(100), "id").rdd.getNumPartitions() > 1
    )


def test_churn_model_ranks_holdout_users_without_label_leakage(features, labels):
    predictions_df = viewers.predict_churn_risk(features, labels)
    assert_classifier_quality(
        predictions_df, "churned", "churn_probability", calibration=0.08
    )
    flipped_label = F.when(is_holdout("user_id"), 1 - F.col("churned")).otherwise(
        F.col("churned")
    )
    rescored_df = viewers.predict_churn_risk(
        features, labels.withColumn("churned", flipped_label)
    )
    assert collect_sorted_rows(rescored_df.drop("churned")) == collect_sorted_rows(
        predictions_df.drop("churned")
    )


def test_archetype_model_predicts_all_five_classes(features, labels):
    predictions_df = viewers.predict_viewer_archetypes(features, labels)
    holdout_pdf = collect_holdout(predictions_df, "archetype")
    accuracy = (holdout_pdf.archetype == holdout_pdf.predicted_archetype).mean()
    assert accuracy >= 0.8
    assert set(holdout_pdf.predicted_archetype) == set(viewers.ARCHETYPES)
    overall_df = evaluate_accuracy(
        predictions_df, "archetype", "predicted_archetype"
    ).where("archetype IS NULL")
    assert get_single_row(overall_df)["accuracy"] == pytest.approx(accuracy)


def test_single_training_class_is_predicted_for_all_users(features, labels):
    predictions_df = viewers.predict_viewer_archetypes(
        features, labels.where("archetype = 'casual'")
    )
    assert set(values(predictions_df, "predicted_archetype")) == {"casual"}


def test_click_model_ranks_holdout_impressions_without_label_leakage(spark, data_dir):
    ad_events_df = derived.derive_ad_events(spark, data_dir)
    campaigns_df = derived.campaigns(spark, data_dir)
    predictions_df = clicks.predict_click_probabilities(ad_events_df, campaigns_df)
    assert_classifier_quality(
        predictions_df, "clicked", "click_probability", calibration=0.04
    )
    masked_impression_id = F.when(
        ~is_holdout("impression_event_id"), F.col("impression_event_id")
    )
    rescored_df = clicks.predict_click_probabilities(
        ad_events_df.withColumn("impression_event_id", masked_impression_id),
        campaigns_df,
    )
    assert collect_sorted_rows(rescored_df.drop("clicked")) == collect_sorted_rows(
        predictions_df.drop("clicked")
    )


def test_segments_are_compact_and_independent_of_partitioning(sessions):
    segments_df = segments.assign_viewer_segments(sessions)
    segments_pdf = segments_df.toPandas()
    points = np.log1p(segments_pdf[list(segments.ACTIVITY_COLUMNS)].astype(float))
    centroids = points.groupby(segments_pdf.segment).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    inertia = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ].sum()
    assert inertia <= 0.2 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert_results_equal(
        segments.assign_viewer_segments(sessions.repartition(3)), segments_df
    )


def test_fewer_distinct_users_than_segments(spark):
    events_df = create_clean_events_df(
        spark,
        make_event(user_id="a"),
        make_event(user_id="b"),
        make_event(0, "search", user_id="c"),
    )
    segments_df = segments.assign_viewer_segments(find_sessions(events_df))
    assert values(segments_df, "segment", "user_id") == [0, 0, 1]
