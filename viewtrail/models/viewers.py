"""Churn risk and archetype models, trained on the volume and timing of each user's viewing."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import TimestampLike, utc_date, whole_seconds_between
from viewtrail.models.classifier import predict_class_probabilities, is_holdout
from viewtrail.models.layout import repartition_deterministically
from viewtrail.runtime import materialize

ARCHETYPES = ("power", "regular", "casual", "churning", "new")

_REGULARIZATION = 0.002


def build_viewer_features(
    sessions: DataFrame, since: TimestampLike, until: TimestampLike
) -> DataFrame:
    """Build a ``features`` vector per user that captures activity volume and trend.

    Timing is measured as a fraction of the period from ``since`` to ``until``. Sessions outside it
    are caused by clock skew, and count towards the volume features but not the timing features.
    """
    offset_in_period = F.when(
        F.col("second").between(0, F.col("period")), F.col("second")
    )
    log_session_count = F.log1p(F.count("*"))
    timing_features = [
        F.zeroifnull(F.try_divide(agg_func(offset_in_period), F.max("period")) - 0.5)
        for agg_func in (F.min, F.avg, F.max)
    ]
    features = [
        log_session_count,
        F.log1p(F.count_distinct(utc_date("session_start"))),
        *(
            F.log1p(F.sum(name))
            for name in ("event_count", "content_plays", "searches")
        ),
        (F.sum("content_completes") + 1) / (F.sum("content_plays") + 2),
        (F.sum("content_abandons") + 1) / (F.sum("content_plays") + 2),
        *timing_features,
        # Interaction terms: with more sessions, skewed timing is less likely to be due to chance.
        *(feature * log_session_count for feature in timing_features),
    ]
    return (
        sessions.withColumn(
            "second", whole_seconds_between(F.lit(since), "session_start")
        )
        .withColumn("period", whole_seconds_between(F.lit(since), F.lit(until)))
        .groupBy("user_id")
        .agg(array_to_vector(F.array(*features)).alias("features"))
    )


def _predict(
    features: DataFrame, labels: DataFrame, label_col: str, classes: tuple
) -> DataFrame:
    valid_labels = labels.where(F.col(label_col).isin(*classes)).select(
        "user_id", label_col
    )
    users = features.join(valid_labels, "user_id", "left").withColumn(
        "is_holdout", is_holdout("user_id")
    )
    users = materialize(users)
    train_df = users.where(~F.col("is_holdout") & F.col(label_col).isNotNull())
    weighted_df = repartition_deterministically(train_df, "user_id").withColumn(
        "weight", F.lit(1.0)
    )
    return predict_class_probabilities(
        weighted_df, users, label_col, classes, _REGULARIZATION
    )


def predict_churn_risk(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each user's churn probability, training on the labelled non-holdout users."""
    return _predict(features, labels, "churned", (0, 1)).select(
        "user_id",
        "is_holdout",
        "churned",
        F.col("probabilities")[1].alias("churn_probability"),
    )


def predict_viewer_archetypes(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each user's most likely archetype, training on the labelled non-holdout users."""
    argmax_position = F.array_position(
        "probabilities", F.array_max("probabilities")
    ).cast("int")
    prediction = F.element_at(F.lit(list(ARCHETYPES)), argmax_position)
    return _predict(features, labels, "archetype", ARCHETYPES).select(
        "user_id", "is_holdout", "archetype", prediction.alias("predicted_archetype")
    )
