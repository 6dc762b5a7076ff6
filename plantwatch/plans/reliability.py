"""How sensors fail and recover: signs before failures, common failures, outages, and time without failure.

Readings at exactly midnight are left out, as lines that give only a date get that time.
Everything is first reduced per sensor, as a sensor's readings are the same on every asset
that it is mapped to, and the few rows left are joined to the assets.  What depends on the
order of readings is settled within a sensor's day; only a handful of times per day are then
put in order per sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.functions.cleaning import is_failure
from plantwatch.operators.sequence import epoch_seconds, hours_between, previous_distinct
from plantwatch.plans.equipment import current_records
from plantwatch.plans.layers import Layers
from plantwatch.sources.tables import stored_once

HOUR, WINDOW = 3600, 600


def timed_readings(readings: DataFrame) -> DataFrame:
    """Readings of a known sensor at a known time of day, with ``failed``."""
    t = F.col("log_datetime")
    return (readings.where(F.col("sensor_id").isNotNull() & t.isNotNull() & (epoch_seconds(t) % 86_400 != 0))
            .withColumn("failed", is_failure("log_type")))


def mapped_assets(relation: DataFrame) -> DataFrame:
    """Distinct ``sensor_id, asset_id`` pairs of the bridge, both known."""
    return relation.select("sensor_id", F.col("equipment_id").alias("asset_id")).na.drop().distinct()


# --- DataFrame forms -------------------------------------------------------------------

def compare_early_readings(readings: DataFrame) -> DataFrame:
    """Per sensor, readings in the hour before one of its failures against all its others.

    Whether a failure follows within an hour depends only on the last failure of the reading's own clock
    hour and the first one of the next, so readings are joined to one row per sensor and hour.
    """
    rows = stored_once(timed_readings(readings).select("sensor_id", "log_datetime", "temperature", "vibration", "failed"))
    rows = rows.withColumn("hour", F.floor(epoch_seconds("log_datetime") / HOUR))
    hourly = rows.where("failed").groupBy("sensor_id", "hour").agg(F.min("log_datetime").alias("first"), F.max("log_datetime").alias("last"))
    none = F.lit(None).cast("timestamp_ntz")
    ahead = (hourly.select("sensor_id", "hour", "last", none.alias("next"))
             .unionAll(hourly.select("sensor_id", F.col("hour") - 1, none, "first"))
             .groupBy("sensor_id", "hour").agg(F.max("last").alias("last"), F.max("next").alias("next")))
    t = F.col("log_datetime")
    early = F.coalesce(t < F.col("last"), F.lit(False)) | F.coalesce(t + F.expr("INTERVAL 1 HOUR") >= F.col("next"), F.lit(False))
    marked = rows.where("NOT failed").join(ahead, ["sensor_id", "hour"], "left").withColumn("early", early)

    def mean(column: str, kind: Column) -> Column:
        return F.avg(F.when(kind & (F.abs(column) < float("inf")), F.col(column)))

    is_early, normal = F.col("early"), ~F.col("early")
    return (marked.groupBy("sensor_id").agg(
        F.count_if(is_early).alias("early_readings"), F.count_if(normal).alias("normal_readings"),
        mean("temperature", is_early).alias("temp_early"), mean("temperature", normal).alias("temp_normal"),
        mean("vibration", is_early).alias("vib_early"), mean("vibration", normal).alias("vib_normal"))
        .where("early_readings > 0 AND normal_readings > 0"))


def common_failures(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Pairs of an asset's sensors that fail in the same ten minutes more often than chance.

    Sensors are first reduced to one row per window.  Pairs are then formed per asset and window, so a
    busy asset is spread over its windows, and counted before they are shuffled.
    """
    windows = (timed_readings(readings).groupBy("sensor_id", F.floor(epoch_seconds("log_datetime") / WINDOW).alias("window"))
               .agg(F.max("failed").alias("failed")))
    by_window = (windows.join(mapped_assets(relation), "sensor_id").groupBy("asset_id", "window")
                 .agg(F.array_sort(F.collect_set(F.when(F.col("failed"), F.col("sensor_id")))).alias("failing")))
    alone = windows.where("failed").groupBy("sensor_id").agg(F.count("*"))
    spans = by_window.groupBy("asset_id").agg(F.count("*").alias("w"))
    pairs = (by_window.where(F.size("failing") > 1).select("asset_id", "failing", F.explode("failing").alias("sensor_a"))
             .select("asset_id", "sensor_a", F.explode("failing").alias("sensor_b")).where("sensor_a < sensor_b")
             .groupBy("asset_id", "sensor_a", "sensor_b").agg(F.count("*").alias("windows_both")))
    counted = (pairs.join(alone.toDF("sensor_a", "windows_a"), "sensor_a").join(alone.toDF("sensor_b", "windows_b"), "sensor_b")
               .join(spans, "asset_id").where("windows_both * w > windows_a * windows_b"))
    return counted.select("asset_id", "sensor_a", "sensor_b", "windows_a", "windows_b", "windows_both",
                          (F.col("windows_both") * F.col("w") / (F.col("windows_a") * F.col("windows_b"))).alias("lift"))


def sensor_outages(readings: DataFrame) -> DataFrame:
    """Per sensor: closed and open outages with their hours, and the hours from its first to its last time.

    An outage is a run of times with a failure, up to the next time without one.  Outages within a day
    are summed up there.  What may reach over midnight is kept as up to four times per day.
    """
    times = timed_readings(readings).groupBy("sensor_id", "log_datetime").agg(F.max("failed").alias("failed"))
    times = times.withColumn("day", F.to_date("log_datetime"))
    # what follows a time is looked up backwards: a frame that grows costs one step per row, one that shrinks starts anew for each
    in_day, day_back = (Window.partitionBy("sensor_id", "day").orderBy(t) for t in ("log_datetime", F.desc("log_datetime")))
    works = F.when(~F.col("failed"), F.col("log_datetime"))
    runs = times.select("*", F.max(works).over(in_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                        F.min(works).over(day_back.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
                        F.coalesce(~F.lag("failed").over(in_day), F.lit(True)).alias("fresh"))
    starts = F.col("failed") & F.col("fresh") & F.col("before").isNotNull()
    hours = F.when(starts & F.col("after").isNotNull(), hours_between("log_datetime", "after"))
    days = runs.groupBy("sensor_id", "day").agg(
        F.count(hours).alias("outages"), F.sum(hours).alias("hours"), F.max(hours).alias("longest"),
        F.min(F.struct("log_datetime", "failed")).alias("first"), F.min(works).alias("works"),
        F.max(F.when(starts & F.col("after").isNull(), F.col("log_datetime"))).alias("fails"), F.max(F.struct("log_datetime", "failed")).alias("last"))

    points = days.select("sensor_id", F.explode(F.array_distinct(F.array(
        "first", F.struct(F.col("works").alias("log_datetime"), F.lit(False).alias("failed")),
        F.struct(F.col("fails").alias("log_datetime"), F.lit(True).alias("failed")), "last"))).alias("p")).select("sensor_id", "p.*").where("log_datetime IS NOT NULL")
    whole, whole_back = (Window.partitionBy("sensor_id").orderBy(t) for t in ("log_datetime", F.desc("log_datetime")))
    over_days = points.select(
        "*", F.min(works).over(whole_back.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
        F.max("log_datetime").over(Window.partitionBy("sensor_id")).alias("end"),
        F.coalesce(~F.lag("failed").over(whole), F.lit(True)).alias("fresh"))
    closed = F.when(F.col("failed") & F.col("fresh") & F.col("after").isNotNull(), hours_between("log_datetime", "after"))
    opened = F.when(F.col("failed") & F.col("fresh") & F.col("after").isNull(), hours_between("log_datetime", "end"))
    across = over_days.groupBy("sensor_id").agg(
        F.count(closed).alias("outages"), F.sum(closed).alias("hours"), F.max(closed).alias("longest"), F.count(opened).alias("open_outages"),
        F.sum(opened).alias("open_hours"), hours_between(F.min("log_datetime"), F.max("log_datetime")).alias("span"))
    within = days.groupBy("sensor_id").agg(F.sum("outages").alias("outages"), F.sum("hours").alias("hours"), F.max("longest").alias("longest"))
    both = across.unionByName(within, allowMissingColumns=True)
    return both.groupBy("sensor_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("outages", "open_outages", "hours", "open_hours", "span")],
                                         F.max("longest").alias("longest"))


def recovery_times(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Per asset: how many outages its sensors had, how long they lasted, and the share of time its sensors worked."""
    sums = sensor_outages(readings).join(mapped_assets(relation), "sensor_id").groupBy("asset_id").agg(
        *[F.sum(c).alias(c) for c in ("outages", "open_outages", "hours", "open_hours", "span")], F.max("longest").alias("longest_hours"))
    return sums.select("asset_id", "outages", "open_outages", F.when(F.col("outages") > 0, F.col("hours") / F.col("outages")).alias("mean_hours"),
                       "longest_hours", F.when(F.col("span") > 0, 1 - (F.col("hours") + F.col("open_hours")) / F.col("span")).alias("availability"))


def failure_free_curve(readings: DataFrame, relation: DataFrame, current: DataFrame) -> DataFrame:
    """Per equipment group and hours since a failure, the share of sensors that have not failed again (a Kaplan-Meier curve).

    Intervals are counted by length per sensor before the join to assets; the curve has one row
    per group and hour at which an interval ended.
    """
    rows = timed_readings(readings)
    failing = rows.where("failed").select("sensor_id", "log_datetime").distinct()
    ended = previous_distinct(failing, ["sensor_id"], "log_datetime").where("prev IS NOT NULL").select(
        "sensor_id", F.ceil(hours_between("prev", "log_datetime")).alias("hours"), F.lit(1).alias("failed"))
    last = rows.groupBy("sensor_id").agg(F.max(F.when(F.col("failed"), F.col("log_datetime"))).alias("failure"), F.max("log_datetime").alias("end"))
    running = last.where("end > failure").select("sensor_id", F.ceil(hours_between("failure", "end")).alias("hours"), F.lit(0).alias("failed"))
    lengths = ended.unionAll(running).groupBy("sensor_id", "hours").agg(F.count("*").alias("n"), F.sum("failed").alias("failed"))
    groups = current.select(F.col("equipment_id").alias("asset_id"), "group_name")
    per_group = (lengths.join(mapped_assets(relation), "sensor_id").join(groups, "asset_id", "left")
                 .groupBy("group_name", "hours").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed")))
    by_hours, hours_back = (Window.partitionBy("group_name").orderBy(h) for h in ("hours", F.desc("hours")))
    at_risk = per_group.withColumn("at_risk", F.sum("n").over(hours_back.rowsBetween(Window.unboundedPreceding, 0))).where("failed > 0")
    left = F.product(1 - F.col("failed") / F.col("at_risk")).over(by_hours.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("group_name", F.col("hours").cast("long").alias("hours"), "at_risk", "failed", left.alias("failure_free"))


# --- (spark, raw_dir) forms --------------------------------------------------------------

def readings_before_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether a sensor's readings differ in the hour before it fails."""
    return compare_early_readings(Layers(spark, raw_dir).logs_with_id)


def sensors_failing_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of sensors on one asset that fail together more often than chance."""
    lay = Layers(spark, raw_dir)
    return common_failures(lay.logs_with_id, lay.relation)


def asset_recovery_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long failures last per asset, and how much of the time its sensors work."""
    lay = Layers(spark, raw_dir)
    return recovery_times(lay.logs_with_id, lay.relation)


def failure_free_time_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each group's sensors without a new failure some hours after their last."""
    lay = Layers(spark, raw_dir)
    return failure_free_curve(lay.logs_with_id, lay.relation, current_records(lay.equipment_lines))
