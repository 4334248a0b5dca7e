"""Churn prediction: which recently active users will be inactive in the coming week."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.actions import ACCOUNT_DELETION
from footfall.functions.frames import drop_null_rows
from footfall.functions.times import DAY, to_micros, micros_between
from footfall.workspace import store_with_metrics

ACTIVE_DAYS = 14
HORIZON_DAYS = 7

_AUC_BINS = 100_000


def _build_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per user and `lag`, with prior activity features and a `churned` label.

    `lag` is the number of days before the cutoff, in whole-week steps. Each day of activity feeds
    the label of one lag and the features of the next two, so the cost is linear in the history.
    """
    label_lag = -HORIZON_DAYS * F.floor(F.col("day") / HORIZON_DAYS)
    min_lag = F.greatest(label_lag - ACTIVE_DAYS, F.lit(0))
    lags = F.sequence(min_lag, label_lag, F.lit(HORIZON_DAYS))
    daily_activity = (
        drop_null_rows(events, "user_id")
        .filter(F.col("event_time") < cutoff + HORIZON_DAYS * DAY)
        .withColumn(
            "day", F.floor(micros_between(F.lit(cutoff), "event_time") / to_micros(DAY))
        )
        .groupBy("user_id", "day")
        .agg(
            F.count("*").alias("events"),
            F.max("event_time").alias("last_seen"),
            F.count_if(F.col("event_action") == ACCOUNT_DELETION).alias("deletions"),
        )
        .withColumn("lag", F.explode(lags))
    )
    relative_day = F.col("day") + F.col("lag")
    in_lookback = relative_day.between(-ACTIVE_DAYS, -1)
    examples = daily_activity.groupBy("user_id", "lag").agg(
        F.max(F.when(in_lookback, F.col("last_seen"))).alias("last_seen"),
        F.count_if(in_lookback).alias("active_days"),
        F.count_if(relative_day.between(-HORIZON_DAYS, -1)).alias("recent_days"),
        F.sum(F.when(in_lookback, F.col("events"))).alias("events"),
        (F.count_if(in_lookback & (F.col("deletions") > 0)) > 0).alias("deleted"),
        (F.count_if(relative_day.between(0, HORIZON_DAYS - 1)) == 0).alias("churned"),
    )
    idle_days = micros_between("last_seen", F.lit(cutoff)) / to_micros(DAY) - F.col(
        "lag"
    )
    return drop_null_rows(examples, "last_seen").withColumn("idle_days", idle_days)


def _feature_columns() -> list[Column]:
    return [
        F.col("idle_days"),
        F.log("active_days"),
        F.log1p("recent_days"),
        F.log("events"),
        F.col("deleted").cast("double"),
    ]


def predict_churn(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict `churn_probability` for each user active in the two weeks before the cutoff.

    Trains a logistic regression on recency and frequency, using examples from every earlier week.
    Events at or after the cutoff only determine the `churned` label. If the training set is empty
    or has a single class, every user gets the smoothed historical churn rate.
    """
    is_training = F.col("lag") > 0
    examples, metrics = store_with_metrics(
        _build_examples(events, cutoff),
        users=F.count_if(is_training),
        churned=F.count_if(is_training & F.col("churned")),
    )
    if 0 < metrics["churned"] < metrics["users"]:
        training = examples.filter(is_training).select(
            array_to_vector(F.array(*_feature_columns())).alias("features"),
            F.col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=2 / metrics["users"], maxIter=20, tol=1e-3
        ).fit(training)
        terms = zip(
            _feature_columns(), model.coefficients.toArray().tolist(), strict=True
        )
        margin = sum(
            (feature * weight for feature, weight in terms), F.lit(model.intercept)
        )
        probability = 1 / (1 + F.exp(-margin))
    else:
        probability = F.lit((metrics["churned"] + 1) / (metrics["users"] + 2))
    return examples.filter(~is_training).select(
        "user_id", "last_seen", "churned", probability.alias("churn_probability")
    )


def churn_quality(predictions: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute held-out ROC AUC and mean squared error for the model and the baseline.

    The baseline ranks users by idle time and predicts the observed churn rate for everyone.
    """
    idle_score = micros_between("last_seen", F.lit(cutoff)) / to_micros(
        ACTIVE_DAYS * DAY
    )
    label = F.col("churned").cast("double")
    scores = F.stack(
        F.lit(2), F.lit("model"), "churn_probability", F.lit("baseline"), idle_score
    )
    bins = (
        predictions.select("churned", scores.alias("predictor", "score"))
        .groupBy("predictor", F.floor(F.col("score") * _AUC_BINS).alias("bin"))
        .agg(
            F.sum(label).alias("gone"),
            F.sum(1 - label).alias("stayed"),
            F.sum((F.col("score") - label) ** 2).alias("error"),
        )
    )
    cum_retained = F.sum("stayed").over(Window.partitionBy("predictor").orderBy("bin"))
    bins = bins.withColumn(
        "in_order", F.col("gone") * (cum_retained - F.col("stayed") / 2)
    )
    churned, retained = F.sum("gone"), F.sum("stayed")
    total = churned + retained
    sse = F.when(F.col("predictor") == "model", F.sum("error")).otherwise(
        churned * retained / total
    )
    return bins.groupBy("predictor").agg(
        total.cast("long").alias("users"),
        F.try_divide(F.sum("in_order"), churned * retained).alias("roc_area"),
        (sse / total).alias("mean_squared_error"),
    )
