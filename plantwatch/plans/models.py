"""Learned views of the readings: operating regimes, failure prediction, next-day forecast.

All three train with Spark MLlib or grouped aggregates, so the data stays
partitioned across the cluster; only model coefficients (a few numbers) live
on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.cleaning import is_failure
from plantwatch.plans.layers import Layers, enrich_readings, parse_log_lines, with_sensor_id
from plantwatch.sources.tables import stored_once

REGIMES = 4
SEED = 7
HOLDOUT_DAYS = 7
#: Lines farther from the middle date of their file count as misdated.
FARTHEST_DAYS = 31


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf")))


def well_dated_readings(lines: DataFrame) -> DataFrame:
    """Readings with ``sensor_id`` of all lines but misdated ones.

    A file covers a short time, so a line is misdated if it lies more than ``FARTHEST_DAYS`` from the
    middle date of its file, or more than a day after the file landed.  How long sensors were silent
    before or after doesn't matter.  Readings without a date stay.
    """
    rows = with_sensor_id(parse_log_lines(lines, keep=("file_path", "file_modified"))).withColumn("_day", F.unix_date(F.to_date("log_datetime")))
    middles = rows.groupBy("file_path").agg(F.percentile_approx("_day", 0.5).alias("_middle"))
    near = (F.abs(F.col("_day") - F.col("_middle")) <= FARTHEST_DAYS) & (F.col("_day") <= F.unix_date(F.to_date("file_modified")) + 1)
    return rows.join(middles, "file_path").where(F.coalesce(near, F.col("_day").isNull())).drop("file_path", "file_modified", "_day", "_middle")


def fit_converged(stages: Callable[[int], list], rows: DataFrame, rounds: Callable[[PipelineModel], int]) -> PipelineModel:
    """Fit a pipeline, allowing more rounds until it stops on its own."""
    allowed = 100
    while True:
        model = Pipeline(stages=stages(allowed)).fit(rows)
        if rounds(model) < allowed:
            return model
        allowed *= 4


def cluster_readings(logs: DataFrame, k: int = REGIMES, tol: float = 1e-6) -> DataFrame:
    """Operating regimes of (temperature, vibration): k-means on standardized readings until convergence.

    Returns one row per regime with its size, centre and ranges in original
    units, and the share of failure lines in it.
    """
    rows = stored_once(logs.where(_finite("temperature") & _finite("vibration")).select(
        "temperature", "vibration", is_failure("log_type").cast("int").alias("_fail")))
    model = fit_converged(lambda allowed: [
        VectorAssembler(inputCols=["temperature", "vibration"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, maxIter=allowed, tol=tol, featuresCol="_features", predictionCol="regime"),
    ], rows, lambda m: m.stages[-1].summary.numIter)
    scored = model.transform(rows)
    return scored.groupBy("regime").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("temp_center"), F.avg("vibration").alias("vib_center"),
        F.min("temperature").alias("temp_min"), F.max("temperature").alias("temp_max"),
        F.min("vibration").alias("vib_min"), F.max("vibration").alias("vib_max"),
        F.avg("_fail").alias("failure_share"))


def failure_features(logs_with_id: DataFrame, train_end) -> DataFrame:
    """Per line: readings, hour, the sensor's failure rate before ``train_end`` and the label.

    The sensor history uses training days only, so held-out days never leak
    into the features.
    """
    rows = logs_with_id.where(F.col("log_datetime").isNotNull() & F.col("sensor_id").isNotNull())
    rows = rows.select("sensor_id", "log_datetime", F.to_date("log_datetime").alias("log_date"),
                       F.hour("log_datetime").alias("hour"),
                       F.coalesce(F.col("temperature"), F.lit(0.0)).alias("temperature"),
                       F.coalesce(F.col("vibration"), F.lit(0.0)).alias("vibration"),
                       F.col("temperature").isNull().cast("double").alias("temp_missing"),
                       F.col("vibration").isNull().cast("double").alias("vib_missing"),
                       is_failure("log_type").cast("double").alias("label"))
    history = (rows.where(F.col("log_date") < F.lit(train_end)).groupBy("sensor_id")
               .agg(F.avg("label").alias("sensor_rate"), F.count(F.lit(1)).alias("sensor_lines")))
    prior = rows.where(F.col("log_date") < F.lit(train_end)).agg(F.avg("label")).scalar()
    j = rows.join(history, "sensor_id", "left")
    return j.select("*", F.coalesce(F.col("sensor_rate"), prior).alias("sensor_failure_rate"),
                    F.log1p(F.coalesce("sensor_lines", F.lit(0))).alias("sensor_volume")).drop(
        "sensor_rate", "sensor_lines")


FEATURES = ["temperature", "vibration", "temp_missing", "vib_missing", "hour", "sensor_failure_rate", "sensor_volume"]


def train_failure_classifier(logs_with_id: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Logistic regression predicting a failure line; trained on early days, scored on the last ones.

    Returns one row per held-out day with lines, actual and predicted
    failures, accuracy, and the held-out area under the ROC curve.
    """
    logs = stored_once(logs_with_id.select("sensor_id", "log_datetime", "log_type", "temperature", "vibration"))
    last_day = logs.agg(F.max(F.to_date("log_datetime"))).first()[0]
    train_end = F.date_sub(F.lit(last_day), holdout_days - 1)
    data = stored_once(failure_features(logs, train_end))
    train = data.where(F.col("log_date") < train_end)
    test = data.where(F.col("log_date") >= train_end)
    model = fit_converged(lambda allowed: [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=allowed, regParam=0.01),
    ], train, lambda m: m.stages[-1].summary.totalIterations)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("label").cast("long").alias("failures"),
        F.sum("prediction").cast("long").alias("predicted"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.get(vector_to_array("probability"), 1)).alias("mean_probability"),
    ).withColumn("holdout_auc", F.lit(float(auc)))


def forecast_next_day(fact: DataFrame) -> DataFrame:
    """Next-day failure forecast per asset from a linear trend over its whole daily history.

    Every asset with a reading gets a forecast, and days without failures count as
    zero.  The least-squares line needs only each asset's sum of failures and of
    failures times day, so no row per asset and day is made up.  The forecast is the
    line at the day after the recorded span, floored at zero, next to the daily mean.
    """
    first, last = (day or dt.date(1970, 1, 1) for day in fact.agg(F.min("log_date"), F.max("log_date")).first())
    n = (last - first).days + 1
    middle = (1 - n) / 2  # mean of the days counted back from the last one, which is 0
    spread = n * (n * n - 1) / 12
    dated = fact.where(F.col("asset_id").isNotNull() & F.col("log_date").isNotNull())
    failed = F.when(is_failure("log_type"), 1.0).otherwise(0.0)
    sums = dated.groupBy("asset_id").agg(
        (F.sum(failed) / n).alias("daily_mean"),
        F.sum(failed * (F.datediff("log_date", F.lit(last)) - F.lit(middle))).alias("_moment"))
    slope = F.col("_moment") / F.lit(spread) if n > 1 else F.lit(None).cast("double")
    trend = F.col("daily_mean") + F.coalesce(slope, F.lit(0.0)) * F.lit(1 - middle)
    return sums.select("asset_id", F.date_add(F.lit(last), 1).alias("forecast_date"),
                       F.greatest(F.lit(0.0), trend).alias("forecast"), "daily_mean", slope.alias("slope"))


def reading_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Operating regimes of sensor readings found by k-means."""
    return cluster_readings(Layers(spark, raw_dir).logs)


def failure_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure prediction from readings, sensor history and hour, scored on held-out days."""
    return train_failure_classifier(well_dated_readings(Layers(spark, raw_dir).log_lines))


def failure_forecast_per_asset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Next-day failure count forecast per asset."""
    lay = Layers(spark, raw_dir)
    return forecast_next_day(enrich_readings(well_dated_readings(lay.log_lines), lay.relation))
