"""Learned views of play: robot detection, next-hour forecasts, play-style clusters.

Features are built with aggregates that Spark combines per task before any
shuffle, and the models are Spark MLlib estimators fitted on all rows, so the
work is spread over the cluster. Hourly features are computed per user (or
team) and hour first, which bounds every later per-key step by the number of
active hours rather than by raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorestream.workspace import reliable_checkpoint

USER_FEATURES = [
    "log_events",
    "events_per_active_hour",
    "hourly_count_cv",
    "active_hour_share",
    "mean_score",
    "score_sd",
    "log_teams",
]


def user_activity_features(events: DataFrame) -> DataFrame:
    """Per-user activity profile from timed events.

    Rhythm is read from per-hour event counts: how many events an active
    hour holds, how much that varies, and what share of the user's active
    span has any event at all.
    """
    hour = F.floor(F.unix_millis("event_time") / F.lit(3_600_000)).cast("bigint")
    per_hour = events.groupBy("user", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("double")).alias("s"),
        F.sum(F.col("score").cast("double") * F.col("score")).alias("s2"),
    )
    teams = events.groupBy("user").agg(F.count_distinct("team").alias("n_teams"))
    per_user = per_hour.groupBy("user").agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("active_hours"),
        F.avg("n").alias("events_per_active_hour"),
        F.stddev_pop("n").alias("hourly_sd"),
        (F.max("hour") - F.min("hour") + 1).alias("span_hours"),
        F.sum("s").alias("score_sum"),
        F.sum("s2").alias("score_sq_sum"),
    )
    mean = F.col("score_sum") / F.col("n_events")
    variance = F.greatest(F.col("score_sq_sum") / F.col("n_events") - mean * mean, F.lit(0.0))
    return per_user.join(teams, "user").select(
        "user",
        "n_events",
        "n_teams",
        F.log1p("n_events").alias("log_events"),
        F.col("events_per_active_hour").cast("double").alias("events_per_active_hour"),
        F.coalesce(F.col("hourly_sd") / F.col("events_per_active_hour"), F.lit(0.0)).alias("hourly_count_cv"),
        (F.col("active_hours") / F.col("span_hours")).alias("active_hour_share"),
        mean.cast("double").alias("mean_score"),
        F.sqrt(variance).alias("score_sd"),
        F.log1p("n_teams").alias("log_teams"),
    )


def saved_and_loaded(model: PipelineModel, model_dir: str | None) -> PipelineModel:
    """Write a fitted pipeline to ``model_dir`` and score with the loaded copy.

    The saved pipeline is the job's model artifact. The loaded copy carries
    no training summary, whose reference to the session cannot be shipped to
    executors once the session has run ``DataFrame.observe``.
    """
    if model_dir is None:
        return model
    model.write().save(model_dir)
    return PipelineModel.load(model_dir)


def _assembled(features: DataFrame) -> tuple[VectorAssembler, StandardScaler]:
    assembler = VectorAssembler(inputCols=USER_FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return assembler, scaler


def fit_robot_model(labelled: DataFrame):
    """A logistic regression of ``label`` (0 or 1) on the activity features."""
    assembler, scaler = _assembled(labelled)
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, classifier]).fit(labelled)


def robot_detection(
    events: DataFrame, labels: DataFrame, threshold: float = 0.5, folds: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Per user: activity features, the probability that the account is automated, and a flag.

    ``labels`` has ``user`` and ``automated`` for the accounts known so far.
    Accounts are dealt into ``folds`` by their activity, and each fold is
    scored by a model that learned from the labels of the other folds only. So
    neither an account's name nor its own label decides its flag. Where there
    is no label to learn from, nobody is flagged.
    """
    activity = user_activity_features(events)
    # These are sums of whole numbers, so an account is always dealt to the same fold.
    fold = F.pmod(F.xxhash64("n_events", "n_teams", "mean_score"), F.lit(folds)).cast("int")
    known = labels.select("user", F.col("automated").cast("double").alias("label"))
    accounts = reliable_checkpoint(activity.join(known, "user", "left").withColumn("fold", fold))
    columns = ["user", "n_events", "n_teams", "events_per_active_hour", "active_hour_share", "mean_score"]
    scored = []
    for k in range(folds):
        training = accounts.filter((F.col("fold") != k) & F.col("label").isNotNull())
        own = accounts.filter(F.col("fold") == k)
        if training.isEmpty():
            scored.append(own.select(*columns, F.lit(0.0).alias("robot_probability")))
            continue
        model = saved_and_loaded(fit_robot_model(training), model_dir and f"{model_dir}/fold-{k}")
        scored.append(model.transform(own).select(*columns, vector_to_array("probability")[1].alias("robot_probability")))
    return reduce(DataFrame.unionByName, scored).withColumn("likely_robot", F.col("robot_probability") > threshold)


def evaluate_detection(detected: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: how many labelled accounts are flagged, how many flags are right, and what share of robots they find."""
    flagged, automated = F.col("likely_robot"), F.col("automated")
    counts = detected.join(labels, "user").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(automated).alias("n_automated"),
        F.count_if(flagged).alias("n_flagged"),
        F.count_if(flagged & automated).alias("n_correct"),
    )
    return counts.select(
        "*",
        F.try_divide("n_correct", "n_flagged").alias("precision"),
        F.try_divide("n_correct", "n_automated").alias("recall"),
    )


FORECAST_FEATURES = ["lag_1", "lag_2", "lag_3", "mean_24", "hour_of_day_sin", "hour_of_day_cos"]


def team_hourly_series(events: DataFrame) -> DataFrame:
    """Hourly totals per team at its active hours and at the hour after each.

    The hour after an active hour gets a total of 0 when the team was quiet,
    so the series shows when activity stops without filling every quiet hour:
    a team whose times span decades (a bad timestamp) still has at most twice
    as many rows as active hours.
    """
    hour = F.floor(F.unix_millis("event_time") / F.lit(3_600_000)).cast("bigint")
    totals = events.groupBy("team", hour.alias("hour")).agg(F.sum("score").cast("double").alias("total_score"))
    following = totals.select("team", (F.col("hour") + 1).alias("hour"), F.lit(0.0).alias("total_score"))
    return totals.unionByName(following).groupBy("team", "hour").agg(F.sum("total_score").alias("total_score"))


def forecast_features(series: DataFrame) -> DataFrame:
    """Lagged totals and the mean of the previous 24 hours for every row of the series.

    Range frames over the hour number read quiet hours as 0, so no hour has
    to be materialised for them.
    """
    by_hour = Window.partitionBy("team").orderBy("hour")

    def hours_back(lo: int, hi: int) -> Column:
        return F.coalesce(F.sum("total_score").over(by_hour.rangeBetween(-lo, -hi)), F.lit(0.0))

    angle = (F.col("hour") % 24) * F.lit(2 * 3.141592653589793 / 24)
    return series.select(
        "team",
        "hour",
        "total_score",
        hours_back(1, 1).alias("lag_1"),
        hours_back(2, 2).alias("lag_2"),
        hours_back(3, 3).alias("lag_3"),
        (hours_back(24, 1) / F.lit(24.0)).alias("mean_24"),
        F.sin(angle).alias("hour_of_day_sin"),
        F.cos(angle).alias("hour_of_day_cos"),
    )


def fit_forecast_model(training: DataFrame):
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="total_score", regParam=0.1)
    return Pipeline(stages=[assembler, regression]).fit(training)


def forecast_team_scores(events: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Each team's forecast total for the hour after its last active hour.

    One linear model over lagged totals, the previous day's mean and the hour
    of day is fitted on every team's observed hours; the hour after a team's
    last active hour is not observed yet, so it is left out of training and
    is the row that gets the forecast.
    """
    features = forecast_features(team_hourly_series(events))
    last = Window.partitionBy("team")
    marked = features.withColumn("next_hour", F.max("hour").over(last))
    model = saved_and_loaded(fit_forecast_model(marked.filter(F.col("hour") < F.col("next_hour"))), model_dir)
    predicted = model.transform(marked.filter(F.col("hour") == F.col("next_hour")))
    return predicted.select(
        "team",
        F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_total"),
        F.col("lag_1").alias("last_hour_total"),
    )


def user_activity_clusters(events: DataFrame, k: int = 4, seed: int = 7, model_dir: str | None = None) -> DataFrame:
    """Per user: activity profile and its k-means cluster over standardised features."""
    features = user_activity_features(events)
    assembler, scaler = _assembled(features)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = saved_and_loaded(Pipeline(stages=[assembler, scaler, kmeans]).fit(features), model_dir)
    return model.transform(features).select(
        "user",
        F.col("cluster").cast("int").alias("cluster"),
        "n_events",
        "n_teams",
        "events_per_active_hour",
        "mean_score",
    )
