"""Machine learning queries. Each writes an evaluation report alongside its intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.models import clicks, segments, viewers
from viewtrail.models.classifier import evaluate_accuracy, evaluate_ranking
from viewtrail.operators.sessions import find_sessions
from viewtrail.queries import derived
from viewtrail.runtime import materialize
from viewtrail.sources.inputs import earliest_ingest_ts, latest_ingest_ts, read_input
from viewtrail.sources.store import Store


def _load_features_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    clean = materialize(
        derived.read_clean_events(
            spark, data_dir, (*derived.ACTIVITY_COLUMNS, "ingest_ts")
        )
    )
    start_ts = earliest_ingest_ts(clean)
    end_ts = latest_ingest_ts(clean)
    features = viewers.build_viewer_features(find_sessions(clean), start_ts, end_ts)
    return features, read_input(spark, data_dir, "viewer_labels")


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to five behavioural segments, ordered from least to most active."""
    user_segments = segments.assign_viewer_segments(
        derived.derive_session_fact(spark, data_dir)
    )
    Store.scratch(spark).report(
        "viewer_segments", segments.profile_segments(user_segments)
    )
    return user_segments


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability."""
    predictions = viewers.predict_churn_risk(
        *_load_features_and_labels(spark, data_dir)
    )
    eval_metrics = evaluate_ranking(predictions, "churned", "churn_probability")
    Store.scratch(spark).report("churn_risk_model", eval_metrics)
    return predictions


def viewer_archetype_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's archetype, including churning and new users."""
    predictions = viewers.predict_viewer_archetypes(
        *_load_features_and_labels(spark, data_dir)
    )
    eval_metrics = evaluate_accuracy(predictions, "archetype", "predicted_archetype")
    Store.scratch(spark).report("viewer_archetype_model", eval_metrics)
    return predictions


def ad_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability of each impression."""
    ad_events = derived.derive_ad_events(spark, data_dir)
    campaigns = derived.campaigns(spark, data_dir)
    predictions = clicks.predict_click_probabilities(ad_events, campaigns)
    eval_metrics = evaluate_ranking(predictions, "clicked", "click_probability")
    Store.scratch(spark).report("ad_click_model", eval_metrics)
    return predictions
