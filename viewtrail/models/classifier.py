"""Logistic regression with a deterministic holdout split, shared by all supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.models.layout import round_parameters
from viewtrail.operators.ordering import OrderedRows
from viewtrail.runtime import materialize

_MODEL_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"


def is_holdout(key_col: str) -> Column:
    """Return true for a hash-based 25% of keys, independent of the other rows in the table."""
    return F.substring(F.md5(key_col), 1, 1).isin("0", "1", "2", "3")


def predict_class_probabilities(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    classes: Sequence[object],
    regularization: float,
    standardize: bool = True,
) -> DataFrame:
    """Fit on ``train_df`` and add an array of per-class ``probabilities`` to ``scoring_df``.

    Both inputs need a ``features`` vector, and ``train_df`` also needs a ``weight``. With fewer
    than two observed classes no model is fitted, and every row gets the smoothed class priors.
    """
    class_weights = dict(train_df.groupBy(label_col).sum("weight").collect())
    if len(class_weights) < 2:
        total = sum(class_weights.values()) + len(classes)
        priors = [(class_weights.get(label, 0) + 1) / total for label in classes]
        return scoring_df.withColumn("probabilities", F.lit(priors))
    observed_classes = [label for label in classes if label in class_weights]
    estimator = LogisticRegression(
        labelCol="class_index",
        weightCol="weight",
        rawPredictionCol="",
        predictionCol="",
        regParam=regularization,
        standardization=standardize,
        maxIter=60,
        tol=1e-5,
    )
    class_index = F.array_position(F.lit(observed_classes), F.col(label_col)) - 1
    model = estimator.fit(train_df.withColumn("class_index", class_index))
    model_probs = F.col("probabilities")
    class_probs = [
        (
            model_probs[observed_classes.index(label)]
            if label in class_weights
            else F.lit(0.0)
        )
        for label in classes
    ]
    return (
        _round_model_parameters(model)
        .transform(scoring_df)
        .select(
            *scoring_df.columns,
            vector_to_array(F.col("probability")).alias("probabilities")
        )
        .withColumn("probabilities", F.array(*class_probs))
    )


def _round_model_parameters(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """Rebuild the model with :func:`round_parameters` applied. The constructor is JVM-only."""
    coefficients = round_parameters(model.coefficientMatrix.toArray())
    matrix = DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True)
    intercepts = DenseVector(round_parameters(model.interceptVector.toArray()))
    constructor_args = (
        model.uid,
        matrix,
        intercepts,
        model.numClasses,
        len(coefficients) > 1,
    )
    rounded_model = LogisticRegressionModel(
        model._new_java_obj(_MODEL_CLASS, *constructor_args)
    )
    return rounded_model.setRawPredictionCol("").setPredictionCol("")


def evaluate_ranking(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the labelled holdout's row count, exact ROC AUC and calibration."""
    counts_by_score = (
        scored_df.where(F.col("is_holdout") & F.col(label_col).isNotNull())
        .groupBy("is_holdout", F.col(probability_col).alias("score"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(label_col) == 1).cast("double").alias("yes"),
            F.count_if(F.col(label_col) == 0).cast("double").alias("no"),
        )
    )
    return (
        OrderedRows.of(materialize(counts_by_score), ["is_holdout"], ["score"])
        .running_totals(no_so_far=F.col("no"))
        .frame()
        .selectExpr(
            "zeroifnull(sum(n)) AS holdout_rows",
            "try_divide(sum(yes * (no_so_far - no / 2)), sum(yes) * sum(no)) AS area_under_roc",
            "sum(score * n) / sum(n) AS mean_probability",
            "sum(yes) / sum(n) AS positive_share",
        )
    )


def evaluate_accuracy(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return accuracy on the labelled holdout per class, plus an overall row with a null label."""
    is_correct = F.col(label_col) == F.col(prediction_col)
    return (
        scored_df.where(F.col("is_holdout") & F.col(label_col).isNotNull())
        .withColumn("is_right", is_correct.cast("int"))
        .rollup(label_col)
        .agg(F.count("*").alias("holdout_rows"), F.avg("is_right").alias("accuracy"))
    )
