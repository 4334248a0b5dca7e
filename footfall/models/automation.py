"""Unsupervised detection of user ids that behave like scripts or shared accounts.

The baseline is estimated from the users themselves, using quartiles for robustness to outliers.
Scripts have an unusually high event rate. Shared accounts have unusually many active hours and
distinct apps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.functions.times import MINUTE, time_bucket_index
from footfall.workspace import store

SCORE_THRESHOLD = 3.5

_SCRIPT_FEATURES = ("events_per_minute", "peak_per_minute")
_SHARED_ACCOUNT_FEATURES = ("active_hours", "apps")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Even for a low-variance feature, a value must be about a third above the median to score 1.
_MIN_SPREAD = 0.3


def _aggregate_user_behaviour(events: DataFrame) -> DataFrame:
    minute_counts = (
        drop_null_rows(events, "user_id", "event_time")
        .groupBy(
            "user_id",
            "app_name",
            time_bucket_index("event_time", MINUTE).alias("minute"),
        )
        .agg(F.count("*").alias("events"))
    )
    return minute_counts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.avg("events").alias("events_per_minute"),
        F.max("events").alias("peak_per_minute"),
        F.count_distinct(F.floor(F.col("minute") / 60)).alias("active_hours"),
        F.greatest(F.count_distinct("app_name"), F.lit(1)).alias("apps"),
    )


def compute_automation_scores(
    events: DataFrame, limit: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return each user's behaviour features, `script_score`, `shared_score` and predicted `kind`.

    Each score is the mean robust z-score of its log-transformed features. `kind` is 'script' or
    'shared', whichever scores higher, if that score exceeds `limit`, and 'person' otherwise.
    """
    users = store(_aggregate_user_behaviour(events))
    features = _SCRIPT_FEATURES + _SHARED_ACCOUNT_FEATURES
    quartiles = users.agg(
        *(
            F.percentile_approx(F.log(name), [0.25, 0.5, 0.75]).alias(name)
            for name in features
        )
    ).first()

    def z_score(feature: str) -> Column:
        q1, median, q3 = quartiles[feature] or (0.0, 0.0, 0.0)
        return (F.log(feature) - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)

    script_score = sum(map(z_score, _SCRIPT_FEATURES)) / len(_SCRIPT_FEATURES)
    shared_score = sum(map(z_score, _SHARED_ACCOUNT_FEATURES)) / len(
        _SHARED_ACCOUNT_FEATURES
    )
    kind = (
        F.when(F.greatest("script_score", "shared_score") <= limit, "person")
        .when(F.col("script_score") >= F.col("shared_score"), "script")
        .otherwise("shared")
    )
    scored = users.withColumns(
        {"script_score": script_score, "shared_score": shared_score}
    )
    return scored.withColumn("kind", kind)
