"""Approximate and sampled failure statistics.

Sketch aggregates (quantile summaries, HyperLogLog++) merge partial states
from every task, so they cost one pass and a bounded state per group however
large or skewed the group is.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.plans.layers import Layers, MappedReadings, count_failures, failures
from plantwatch.schemas import GOLD_READING

PERCENTILES = [0.5, 0.95, 0.99]
# Quantile sketch accuracy: relative rank error 1 / accuracy, well inside 1%.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation: typical error 1%, far inside 5%.
DISTINCT_RSD = 0.01
Z_95 = 1.96


def reading_percentiles(fact: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of temperature and vibration per asset."""
    f = fact.where(F.col("asset_id").isNotNull())
    agg = f.groupBy("asset_id").agg(
        F.percentile_approx("temperature", PERCENTILES, QUANTILE_ACCURACY).alias("_t"),
        F.percentile_approx("vibration", PERCENTILES, QUANTILE_ACCURACY).alias("_v"),
        F.count("temperature").alias("_nt"), F.count("vibration").alias("_nv"))
    cols = []
    for prefix, arr, n in (("temp", "_t", "_nt"), ("vib", "_v", "_nv")):
        for i, q in enumerate(PERCENTILES):
            cols.append(F.when(F.col(n) > 0, F.get(F.col(arr), i)).cast(GOLD_READING).alias(f"{prefix}_p{int(q * 100)}"))
    return agg.where((F.col("_nt") > 0) | (F.col("_nv") > 0)).select("asset_id", *cols)


def distinct_sensors_per_day(logs_with_id: DataFrame) -> DataFrame:
    """Approximate distinct sensors writing lines each day (HyperLogLog++)."""
    rows = logs_with_id.where(F.col("log_datetime").isNotNull() & (F.col("sensor_code") != ""))
    return rows.groupBy(F.to_date("log_datetime").alias("log_date")).agg(
        F.approx_count_distinct("sensor_id", DISTINCT_RSD).alias("sensors"))


def heavy_failing_sensors(fact: DataFrame | MappedReadings, share: float = 0.01) -> DataFrame:
    """Sensors causing at least ``share`` of all failure facts.

    Counts per sensor are a combinable aggregate whose result has one row
    per sensor; the total is a scalar subquery, and only sensors at or over
    the share are kept, so the reported counts are exact and the answer
    holds at most ``1 / share`` rows.
    """
    counts = count_failures(fact, "sensor_id")
    total = counts.agg(F.sum("failures")).scalar()
    return counts.where(F.col("failures") >= F.lit(share) * total).select("sensor_id", "failures")


def sampled_group_failures(fact: DataFrame, dim: DataFrame, fraction: float = 0.01,
                           seed: int | None = None) -> DataFrame:
    """Failures per group estimated from a Bernoulli sample of star-joined fact rows, with a 95% interval.

    Only failures are sampled: rows are drawn independently, so leaving out the
    other levels first changes nothing.  Every joined row is kept independently with probability ``fraction``;
    the estimate is the sampled count over ``fraction`` and the interval is
    the normal approximation of the binomial count.
    """
    joined = star_failures_all_levels(failures(fact), dim)
    sample = joined.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = (sample.groupBy("group_name")
              .agg(F.count(F.lit(1)).alias("sampled")))
    est = F.col("sampled") / F.lit(fraction)
    half = F.lit(Z_95) * F.sqrt(F.col("sampled") * F.lit(1 - fraction)) / F.lit(fraction)
    return counts.select("group_name", "sampled", est.cast("double").alias("estimate"),
                         (est - half).cast("double").alias("low"), (est + half).cast("double").alias("high"))


def star_failures_all_levels(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows of every level joined to the dimension on equal non-null ``asset_id``."""
    d = dim.where(F.col("asset_id").isNotNull()).select("asset_id", "group_name")
    return fact.where(F.col("asset_id").isNotNull()).select("asset_id", "log_type").join(d, "asset_id")


def approx_reading_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of readings per asset."""
    return reading_percentiles(Layers(spark, raw_dir).fact)


def approx_distinct_sensors_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate number of distinct sensors writing each day."""
    return distinct_sensors_per_day(Layers(spark, raw_dir).logs_with_id)


def approx_top_failing_sensors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sensors each causing at least one percent of all failures."""
    return heavy_failing_sensors(Layers(spark, raw_dir).mapped)


def sampled_failure_estimate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures per group estimated from a one-percent sample, with a confidence interval."""
    lay = Layers(spark, raw_dir)
    return sampled_group_failures(lay.fact, lay.dim)


__all__ = [
    "approx_distinct_sensors_per_day",
    "approx_reading_percentiles",
    "approx_top_failing_sensors",
    "distinct_sensors_per_day",
    "heavy_failing_sensors",
    "reading_percentiles",
    "sampled_failure_estimate",
    "sampled_group_failures",
]
