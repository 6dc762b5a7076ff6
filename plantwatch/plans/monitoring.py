"""Failure monitoring reports over the gold fact and the asset dimension.

All of these are grouped aggregates, so Spark computes partial counts on
the map side before the shuffle and a hot sensor or asset costs no more than
any other key.  Windows only run over already aggregated daily rows, whose
number per key is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.cleaning import is_failure, normalized_level, to_gold_reading
from plantwatch.operators.ranking import global_positions, rank_within
from plantwatch.plans.layers import (Layers, MappedReadings, bridge_copies, count_failures, star_failure_counts,
                                     with_layers)


def _count() -> F.Column:
    return F.count(F.lit(1))


def _failure_count() -> F.Column:
    return F.count(F.when(is_failure("log_type"), 1))


# --- DataFrame forms -------------------------------------------------------------

def daily_asset_failures(fact: DataFrame | MappedReadings) -> DataFrame:
    """Failures per ``(asset_id, log_date)``, NULLs as their own values; no dimension join."""
    return count_failures(fact, "asset_id", "log_date")


def daily_group_failures(fact: DataFrame | MappedReadings, dim: DataFrame) -> DataFrame:
    """Star-joined failures per ``(group_name, log_date)`` with the distinct failing assets."""
    return (star_failure_counts(fact, dim, ("log_date",)).groupBy("group_name", "log_date")
            .agg(F.sum("failures").cast("long").alias("failures"), F.count_distinct("asset_id").alias("assets")))


def hourly_asset_failures(fact: DataFrame | MappedReadings) -> DataFrame:
    """Failures per asset in fixed one-hour event-time windows (empty hours absent)."""
    return count_failures(fact, "asset_id", "log_hour").select(
        "asset_id", F.col("log_hour").alias("window_start"),
        (F.col("log_hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "failures")


def asset_failure_rate(fact: DataFrame) -> DataFrame:
    """Share of each asset's fact rows (any level) that are failures."""
    return (fact.groupBy("asset_id").agg(_count().alias("lines"), _failure_count().alias("failures"))
            .withColumn("failure_rate", (F.col("failures") / F.col("lines")).cast("double")))


def level_profile(logs: DataFrame) -> DataFrame:
    """Silver rows per raw level text, with whether it counts as a failure and its normal form."""
    return (logs.groupBy("log_type").agg(_count().alias("rows"))
            .select("log_type", "rows", is_failure("log_type").alias("is_failure"),
                    normalized_level("log_type").alias("normalized")))


def unmapped_sensors(logs_with_id: DataFrame, relation: DataFrame) -> DataFrame:
    """Sensors that log but are absent from the bridge, with their line counts and time range.

    Lines are summarised per sensor first, so the anti-join sees one row per sensor.
    """
    mapped = relation.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    per_sensor = logs_with_id.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        _count().alias("lines"), _failure_count().alias("failures"),
        F.min("log_datetime").alias("first_seen"), F.max("log_datetime").alias("last_seen"))
    return per_sensor.join(mapped, "sensor_id", "left_anti")


def assets_with_no_failures(fact: DataFrame | MappedReadings, dim: DataFrame) -> DataFrame:
    """Dimension assets without any failure; name and group are their least non-null values."""
    assets = (dim.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
              .agg(F.min("name").alias("name"), F.min("group_name").alias("group_name")))
    failing = count_failures(fact, "asset_id").where(F.col("asset_id").isNotNull())
    return assets.join(failing, "asset_id", "left_anti")


def facts_without_dimension(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows per asset_id (NULL included) that match no dimension row."""
    known = dim.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    per_asset = fact.groupBy("asset_id").agg(_count().alias("lines"), _failure_count().alias("failures"))
    return per_asset.join(known, "asset_id", "left_anti")


def equipment_conflicts(equipment: DataFrame) -> DataFrame:
    """Equipment ids whose records disagree on name or group (NULL counts as a value)."""
    def distinct_with_null(c: str) -> F.Column:
        return F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))

    grouped = equipment.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id").agg(
        _count().alias("records"),
        distinct_with_null("name").alias("_names"), distinct_with_null("group_name").alias("_groups"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("group_name")).alias("groups"))
    return (grouped.where((F.col("_names") > 1) | (F.col("_groups") > 1))
            .select("equipment_id", "records", "names", "groups"))


def _exact_avg(c: str) -> F.Column:
    """Average of decimal values: exact decimal sum divided once as a double.

    Independent of how rows are split across tasks, unlike a double sum.
    """
    return F.sum(c).cast("double") / F.count(c)


def daily_sensor_stats(fact: DataFrame | MappedReadings) -> DataFrame:
    """Per sensor and day: readings, and min/max/avg of temperature and vibration."""
    if isinstance(fact, MappedReadings):
        readings = fact.readings.where(F.col("sensor_id").isNotNull()).select(
            "sensor_id", F.to_date("log_datetime").alias("log_date"),
            to_gold_reading("temperature").alias("temperature"), to_gold_reading("vibration").alias("vibration"))
        # a sensor listed n times has every reading n times, which leaves all but the count as it is
        listed = bridge_copies(fact.relation).groupBy("sensor_id").agg(F.sum("copies").alias("_listed"))
        return (daily_sensor_stats(readings).join(listed, "sensor_id")
                .withColumn("readings", F.col("readings") * F.col("_listed")).drop("_listed"))
    return fact.where(F.col("log_date").isNotNull()).groupBy("sensor_id", "log_date").agg(
        _count().alias("readings"),
        F.min("temperature").alias("temp_min"), F.max("temperature").alias("temp_max"),
        _exact_avg("temperature").alias("temp_avg"),
        F.min("vibration").alias("vib_min"), F.max("vibration").alias("vib_max"),
        _exact_avg("vibration").alias("vib_avg"))


def weekly_hour_profile(fact: DataFrame | MappedReadings) -> DataFrame:
    """Failures by ISO day of week (1 = Monday) and hour of day, with contributing days."""
    return (count_failures(fact, "log_hour")
            .groupBy((F.weekday("log_hour") + 1).alias("day_of_week"), F.hour("log_hour").alias("hour"))
            .agg(F.sum("failures").cast("long").alias("failures"), F.count_distinct(F.to_date("log_hour")).alias("days")))


def group_asset_day_rollup(fact: DataFrame | MappedReadings, dim: DataFrame) -> DataFrame:
    """Failure totals at the (group, asset, day), (group, asset), (group) and grand-total levels."""
    j = star_failure_counts(fact, dim, ("log_date",))
    rolled = j.rollup("group_name", "asset_id", "log_date").agg(
        F.sum("failures").cast("long").alias("failures"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "asset")
             .when(F.col("_gid") == 3, "group").otherwise("all"))
    return rolled.select(level.alias("level"), "group_name", "asset_id", "log_date", "failures")


LEVELS = ["INFO", "WARNING", "DEBUG", "CRITICAL", "ERROR"]


def asset_levels(fact: DataFrame) -> DataFrame:
    """Fact rows per asset spread across normalized levels, plus strict failures."""
    lvl = normalized_level("log_type")
    counts = [F.count(F.when(lvl == F.lit(x), 1)).alias(x.lower()) for x in LEVELS]
    agg = fact.groupBy("asset_id").agg(*counts, _count().alias("_all"), _failure_count().alias("strict_failures"))
    other = F.col("_all") - sum(F.col(x.lower()) for x in LEVELS)
    return agg.select("asset_id", *[x.lower() for x in LEVELS], other.alias("other"), "strict_failures")


def top_assets_by_group(fact: DataFrame | MappedReadings, dim: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` assets with most star-joined failures in each group, ties kept."""
    counts = (star_failure_counts(fact, dim).groupBy("group_name", "asset_id")
              .agg(F.sum("failures").cast("long").alias("failures")))
    return rank_within(counts, ["group_name"], "failures", descending=True, out="rnk", max_rank=k).select(
        "group_name", "asset_id", "failures", "rnk")


def sensor_shares(fact: DataFrame | MappedReadings) -> DataFrame:
    """Each sensor's share of its asset's failures and the cumulative share in descending order.

    The cumulative share is a running sum in the order (asset, failures desc,
    sensor_id): computed with one global sort and per-partition offsets, then
    made relative to the asset's first row, so an asset with very many
    sensors is never gathered into one task.
    """
    counts = count_failures(fact, "asset_id", "sensor_id").where(F.col("asset_id").isNotNull())
    totals = counts.groupBy("asset_id").agg(F.sum("failures").alias("asset_failures"))
    scanned = global_positions(
        counts, [F.col("asset_id").asc(), F.col("failures").desc(), F.col("sensor_id").asc_nulls_first()],
        running_sum="failures", sum_out="_run")
    base = scanned.groupBy("asset_id").agg(F.min(F.col("_run") - F.col("failures")).alias("_base"))
    res = scanned.join(base, "asset_id").join(totals, "asset_id")
    return res.select(
        "asset_id", "sensor_id", "failures", F.col("asset_failures").cast("long").alias("asset_failures"),
        (F.col("failures") / F.col("asset_failures")).cast("double").alias("share"),
        ((F.col("_run") - F.col("_base")) / F.col("asset_failures")).cast("double").alias("cum_share"))


def asset_percentiles(fact: DataFrame) -> DataFrame:
    """Every asset's place in the distribution of failure counts: percent rank and decile."""
    counts = (fact.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
              .agg(_failure_count().alias("failures")))
    placed = global_positions(counts, [F.col("failures").asc(), F.col("asset_id").asc()])
    first_of_tie = placed.groupBy("failures").agg(F.min("position").alias("_rank"))
    n = placed.agg(F.count(F.lit(1))).scalar()
    res = placed.join(first_of_tie, "failures")
    pct = F.when(n <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (n - 1))
    return res.select("asset_id", "failures", pct.cast("double").alias("pct_rank"),
                      F.ceil(F.lit(10) * F.col("position") / n).cast("int").alias("decile"))


def shared_sensor_failures(fact: MappedReadings) -> DataFrame:
    """Failures per asset, split into those of sensors that sit on several assets and those of its own."""
    counts = count_failures(fact, "sensor_id", "asset_id")
    shared = (fact.relation.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
              .agg(F.count_distinct("equipment_id").alias("_assets")).where("_assets > 1"))
    split = counts.join(shared, "sensor_id", "left").groupBy("asset_id").agg(
        F.sum("failures").alias("failures"), F.sum(F.when(F.col("_assets").isNotNull(), F.col("failures")).otherwise(0)).alias("shared_failures"))
    return split.select("asset_id", "failures", "shared_failures", (F.col("failures") - F.col("shared_failures")).alias("own_failures"),
                        (F.col("shared_failures") / F.col("failures")).alias("shared_share"))


def weekly_report(fact: MappedReadings, current: DataFrame) -> DataFrame:
    """One row per equipment and week, Monday to Sunday, that has any dated reading.

    Readings are counted per sensor and week before the bridge join.  The list of weeks is bounded by
    the calendar, so each equipment gets it as an array.
    """
    monday = F.date_sub("log_date", F.weekday("log_date"))
    weekly = (fact.readings.where("sensor_id IS NOT NULL AND log_datetime IS NOT NULL").withColumn("log_date", F.to_date("log_datetime"))
              .groupBy("sensor_id", monday.alias("week_start")).agg(_count().alias("readings"), F.count_if(is_failure("log_type")).alias("failures")))
    mapped = weekly.join(bridge_copies(fact.relation), "sensor_id").withColumns(
        {c: F.col(c) * F.col("copies") for c in ("readings", "failures")})
    worst = F.max(F.when(F.col("failures") > 0, F.struct("failures", (-F.col("sensor_id")).alias("sensor"))))
    weeks = mapped.agg(F.collect_set("week_start")).scalar()
    per_week = mapped.groupBy("asset_id", "week_start").agg(
        F.sum("readings").alias("readings"), F.sum("failures").alias("failures"), _count().alias("heard"), worst.alias("worst"))
    before = per_week.select("asset_id", F.date_add("week_start", 7).alias("week_start"), F.col("failures").alias("failures_before"))
    installed = bridge_copies(fact.relation).groupBy("asset_id").agg(_count().alias("sensors"))
    rows = (current.select(F.col("equipment_id").alias("asset_id"), "name", "group_name").withColumn("week_start", F.explode(weeks))
            .join(per_week, ["asset_id", "week_start"], "left").join(before, ["asset_id", "week_start"], "left").join(installed, "asset_id", "left")
            .na.fill(0, ["sensors", "heard", "readings", "failures", "failures_before"]))
    return rows.select("asset_id", "week_start", "name", "group_name", "sensors", (F.col("sensors") - F.col("heard")).alias("silent_sensors"), "readings",
                       "failures", "failures_before", (-F.col("worst.sensor")).alias("worst_sensor"), F.col("worst.failures").alias("worst_failures"))


# --- (spark, raw_dir) forms ----------------------------------------------------------

def asset_failure_mix_by_sensor_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of each asset's failures comes from sensors that it shares with other assets."""
    return shared_sensor_failures(Layers(spark, raw_dir).mapped)



def failures_per_asset_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures per asset and calendar day from the gold fact."""
    return daily_asset_failures(Layers(spark, raw_dir).mapped)


def failures_per_group_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures per equipment group and day, with the number of failing assets."""
    lay = Layers(spark, raw_dir)
    return daily_group_failures(lay.mapped, lay.dim)


def hourly_failures_per_asset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures per asset in one-hour event-time windows."""
    return hourly_asset_failures(Layers(spark, raw_dir).mapped)


def failure_rate_per_asset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each asset's fact rows that are failures."""
    return asset_failure_rate(Layers(spark, raw_dir).fact)


def log_level_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver rows per raw level spelling, showing variants that do not count as failures."""
    return level_profile(Layers(spark, raw_dir).logs)


def unmapped_sensor_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sensors whose readings are lost because the bridge does not map them."""
    lay = Layers(spark, raw_dir)
    return unmapped_sensors(lay.logs_with_id, lay.relation)


def assets_without_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dimension assets that never failed."""
    lay = Layers(spark, raw_dir)
    return assets_with_no_failures(lay.mapped, lay.dim)


def facts_missing_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose asset is absent from the dimension, per asset."""
    lay = Layers(spark, raw_dir)
    return facts_without_dimension(lay.fact, lay.dim)


def equipment_attribute_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Equipment ids whose loaded records disagree on name or group."""
    return equipment_conflicts(Layers(spark, raw_dir).equipment)


def sensor_daily_reading_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily temperature and vibration summary per sensor."""
    return daily_sensor_stats(Layers(spark, raw_dir).mapped)


def failures_by_hour_of_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failures by day of week and hour of day across the whole span."""
    return weekly_hour_profile(Layers(spark, raw_dir).mapped)


def failure_rollup_group_asset_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure totals rolled up over group, asset and day."""
    lay = Layers(spark, raw_dir)
    return group_asset_day_rollup(lay.mapped, lay.dim)


def asset_level_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per asset, fact rows per normalized level."""
    return asset_levels(Layers(spark, raw_dir).fact)


def top_assets_per_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three most failing assets of each group, ties kept."""
    lay = Layers(spark, raw_dir)
    return top_assets_by_group(lay.mapped, lay.dim, 3)


def sensor_share_of_asset_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each sensor's share of its asset's failures."""
    return sensor_shares(Layers(spark, raw_dir).mapped)


def asset_failure_percentile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each asset's percent rank and decile among all assets by failure count."""
    return asset_percentiles(Layers(spark, raw_dir).fact)


# --- Reference SQL (DuckDB) ------------------------------------------------------------

FAILURES_PER_ASSET_PER_DAY_SQL = with_layers("""
SELECT asset_id, log_date, COUNT(*) AS failures FROM fact WHERE log_type = 'ERROR' GROUP BY ALL
""")

FAILURES_PER_GROUP_PER_DAY_SQL = with_layers("""
SELECT dim.group_name, fact.log_date, COUNT(*) AS failures, COUNT(DISTINCT dim.asset_id) AS assets
FROM fact JOIN dim ON fact.asset_id = dim.asset_id WHERE fact.log_type = 'ERROR' GROUP BY ALL
""")

HOURLY_FAILURES_PER_ASSET_SQL = with_layers("""
SELECT asset_id, date_trunc('hour', log_datetime) AS window_start,
       date_trunc('hour', log_datetime) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS failures
FROM fact WHERE log_type = 'ERROR' AND log_datetime IS NOT NULL GROUP BY ALL
""")

FAILURE_RATE_PER_ASSET_SQL = with_layers("""
SELECT asset_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE log_type = 'ERROR') AS failures,
       CAST(COUNT(*) FILTER (WHERE log_type = 'ERROR') AS DOUBLE) / COUNT(*) AS failure_rate
FROM fact GROUP BY asset_id
""")

LOG_LEVEL_PROFILE_SQL = with_layers("""
SELECT log_type, COUNT(*) AS rows, coalesce(log_type = 'ERROR', false) AS is_failure,
       upper(trim(log_type)) AS normalized
FROM silver_logs GROUP BY log_type
""")

UNMAPPED_SENSOR_LINES_SQL = with_layers("""
, ids AS (SELECT *, CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END AS sensor_id
          FROM silver_logs)
SELECT sensor_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE log_type = 'ERROR') AS failures,
       MIN(log_datetime) AS first_seen, MAX(log_datetime) AS last_seen
FROM ids WHERE sensor_id IS NOT NULL
  AND sensor_id NOT IN (SELECT sensor_id FROM silver_relation WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id
""")

ASSETS_WITHOUT_FAILURES_SQL = with_layers("""
SELECT asset_id, MIN(name) AS name, MIN(group_name) AS group_name FROM dim
WHERE asset_id IS NOT NULL
  AND asset_id NOT IN (SELECT asset_id FROM fact WHERE log_type = 'ERROR' AND asset_id IS NOT NULL)
GROUP BY asset_id
""")

FACTS_MISSING_DIMENSION_SQL = with_layers("""
SELECT asset_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE log_type = 'ERROR') AS failures
FROM fact WHERE NOT EXISTS (SELECT 1 FROM dim WHERE dim.asset_id = fact.asset_id)
GROUP BY asset_id
""")

EQUIPMENT_ATTRIBUTE_CONFLICTS_SQL = with_layers("""
SELECT equipment_id, COUNT(*) AS records,
       list_sort(list_distinct(list(name))) AS names, list_sort(list_distinct(list(group_name))) AS groups
FROM silver_equipment WHERE equipment_id IS NOT NULL GROUP BY equipment_id
HAVING COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1
    OR COUNT(DISTINCT group_name) + MAX(CASE WHEN group_name IS NULL THEN 1 ELSE 0 END) > 1
""")

SENSOR_DAILY_READING_STATS_SQL = with_layers("""
SELECT sensor_id, log_date, COUNT(*) AS readings,
       MIN(temperature) AS temp_min, MAX(temperature) AS temp_max, CAST(SUM(temperature) AS DOUBLE) / COUNT(temperature) AS temp_avg,
       MIN(vibration) AS vib_min, MAX(vibration) AS vib_max, CAST(SUM(vibration) AS DOUBLE) / COUNT(vibration) AS vib_avg
FROM fact WHERE log_date IS NOT NULL GROUP BY sensor_id, log_date
""")

FAILURES_BY_HOUR_OF_DAY_SQL = with_layers("""
SELECT CAST(isodow(log_datetime) AS INTEGER) AS day_of_week, CAST(hour(log_datetime) AS INTEGER) AS hour,
       COUNT(*) AS failures, COUNT(DISTINCT log_date) AS days
FROM fact WHERE log_type = 'ERROR' AND log_datetime IS NOT NULL GROUP BY ALL
""")

FAILURE_ROLLUP_GROUP_ASSET_DAY_SQL = with_layers("""
SELECT CASE GROUPING(dim.group_name, dim.asset_id, fact.log_date)
            WHEN 0 THEN 'day' WHEN 1 THEN 'asset' WHEN 3 THEN 'group' ELSE 'all' END AS level,
       dim.group_name, dim.asset_id, fact.log_date, COUNT(*) AS failures
FROM fact JOIN dim ON fact.asset_id = dim.asset_id WHERE fact.log_type = 'ERROR'
GROUP BY ROLLUP (dim.group_name, dim.asset_id, fact.log_date)
""")

ASSET_LEVEL_PIVOT_SQL = with_layers("""
SELECT asset_id,
       COUNT(*) FILTER (WHERE upper(trim(log_type)) = 'INFO') AS info,
       COUNT(*) FILTER (WHERE upper(trim(log_type)) = 'WARNING') AS warning,
       COUNT(*) FILTER (WHERE upper(trim(log_type)) = 'DEBUG') AS debug,
       COUNT(*) FILTER (WHERE upper(trim(log_type)) = 'CRITICAL') AS critical,
       COUNT(*) FILTER (WHERE upper(trim(log_type)) = 'ERROR') AS error,
       COUNT(*) FILTER (WHERE log_type IS NULL
                        OR upper(trim(log_type)) NOT IN ('INFO', 'WARNING', 'DEBUG', 'CRITICAL', 'ERROR')) AS other,
       COUNT(*) FILTER (WHERE log_type = 'ERROR') AS strict_failures
FROM fact GROUP BY asset_id
""")

TOP_ASSETS_PER_GROUP_SQL = with_layers("""
, c AS (SELECT dim.group_name, dim.asset_id, COUNT(*) AS failures
        FROM fact JOIN dim ON fact.asset_id = dim.asset_id WHERE fact.log_type = 'ERROR' GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(RANK() OVER (PARTITION BY group_name ORDER BY failures DESC) AS BIGINT) AS rnk FROM c)
WHERE rnk <= 3
""")

SENSOR_SHARE_OF_ASSET_FAILURES_SQL = with_layers("""
, c AS (SELECT asset_id, sensor_id, COUNT(*) AS failures FROM fact
        WHERE log_type = 'ERROR' AND asset_id IS NOT NULL GROUP BY ALL)
SELECT asset_id, sensor_id, failures, CAST(SUM(failures) OVER (PARTITION BY asset_id) AS BIGINT) AS asset_failures,
       failures / SUM(failures) OVER (PARTITION BY asset_id) AS share,
       SUM(failures) OVER (PARTITION BY asset_id ORDER BY failures DESC, sensor_id ASC NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / SUM(failures) OVER (PARTITION BY asset_id) AS cum_share
FROM c
""")

ASSET_FAILURE_PERCENTILE_SQL = with_layers("""
, c AS (SELECT asset_id, COUNT(*) FILTER (WHERE log_type = 'ERROR') AS failures FROM fact
        WHERE asset_id IS NOT NULL GROUP BY asset_id)
SELECT asset_id, failures,
       CASE WHEN COUNT(*) OVER () <= 1 THEN 0.0 ELSE PERCENT_RANK() OVER (ORDER BY failures) END AS pct_rank,
       CAST(ceil(10.0 * ROW_NUMBER() OVER (ORDER BY failures, asset_id) / COUNT(*) OVER ()) AS INTEGER) AS decile
FROM c
""")

ASSET_FAILURE_MIX_BY_SENSOR_GROUP_SQL = with_layers("""
, s AS (SELECT sensor_id FROM silver_relation WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING COUNT(DISTINCT equipment_id) >= 2)
SELECT asset_id, COUNT(*) AS failures, COUNT(s.sensor_id) AS shared_failures, COUNT(*) - COUNT(s.sensor_id) AS own_failures,
       COUNT(s.sensor_id) / COUNT(*) AS shared_share
FROM fact LEFT JOIN s ON fact.sensor_id = s.sensor_id WHERE log_type = 'ERROR' GROUP BY asset_id
""")
