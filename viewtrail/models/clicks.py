"""Click-through prediction for ad impressions."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.numbers import null_to_zero
from viewtrail.models.classifier import predict_class_probabilities, is_holdout
from viewtrail.models.layout import repartition_deterministically
from viewtrail.operators import attribution
from viewtrail.runtime import materialize

FEATURE_COLUMNS = (
    "ad_format",
    "placement",
    "device_type",
    "campaign_id",
    "campaign_type",
    "budget_tier",
)

# Feature hashing keeps the model size fixed regardless of the cardinality of client-sent values.
_NUM_HASHED_FEATURES = 1 << 14
_REGULARIZATION = 0.002


def predict_click_probabilities(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Predict each impression's click probability, training on the non-holdout impressions.

    Impressions with the same features and label are aggregated into one weighted example, so each
    training iteration scans the distinct combinations rather than every impression.
    """
    join_key = "impression_event_id"
    clicks = (
        attribution.select_clicks(ads)
        .select(join_key, F.lit(1).alias("clicked"))
        .distinct()
    )
    impressions = materialize(
        attribution.select_impressions(ads)
        .join(clicks, join_key, "left")
        .join(campaigns, "campaign_id", "left")
        .select(
            join_key,
            is_holdout(join_key).alias("is_holdout"),
            "clicked",
            *FEATURE_COLUMNS
        )
        .withColumn("clicked", null_to_zero("clicked"))
    )
    train_df = (
        impressions.where("NOT is_holdout")
        .groupBy("clicked", *FEATURE_COLUMNS)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    scored_df = predict_class_probabilities(
        hasher.transform(
            repartition_deterministically(train_df, "clicked", *FEATURE_COLUMNS)
        ),
        hasher.transform(impressions),
        "clicked",
        (0, 1),
        _REGULARIZATION,
        standardize=False,
    )
    probability = F.col("probabilities")[1].alias("click_probability")
    return scored_df.select(join_key, "is_holdout", "clicked", probability)
