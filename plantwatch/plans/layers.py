"""Silver and gold table builds as pure ``DataFrame -> DataFrame`` functions.

* :func:`silver_sensor_logs` -- raw log lines to typed readings: one
  projection over the scan, no shuffle, no filter beyond empty lines.
* :func:`silver_sensor_relation` -- the sensor-to-equipment CSV lines to the
  bridge, duplicates kept.
* :func:`silver_equipment` -- equipment JSON Lines to the equipment table.
* :func:`gold_dim_assets` -- the asset dimension (a rename of the key).
* :func:`gold_fact_sensor_log` -- readings of every level joined to the
  bridge, gold types applied, plus the ``log_date`` partition column.

:class:`Layers` wires them to the landed tables of one folder; every query in
:mod:`plantwatch.plans` starts from it.  Nothing here does I/O besides the
lazy reads, so Catalyst sees one plan from scan to answer and prunes columns
and pushes filters through the parse.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions import cleaning as C
from plantwatch.sources.raw import read_landed

LOG_COLUMNS = ["sensor_code", "log_type", "temperature", "vibration", "log_datetime"]
EQUIPMENT_KEYS = ("equipment_id", "name", "group_name")
FACT_COLUMNS = ["sensor_id", "asset_id", "temperature", "vibration", "log_type", "log_datetime", "log_date"]


def parse_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings for every non-empty line, with the raw columns in ``keep`` carried along.

    Field rules: the line is split at tabs into six fields (empty or absent
    fields are NULL, extra fields ignored).  ``sensor_code`` is the digits of
    the first ``sensor[N]:`` of field 3 (``''`` without a match); ``log_type``
    is field 2 as written; ``temperature`` is field 5 up to its first comma
    and ``vibration`` field 6 without ``)``, both NULL for ``err`` or
    non-numbers; ``log_datetime`` comes from the first ``[...]`` of field 1.
    """
    f1, f2, f3, _f4, f5, f6 = C.split_fields("line", "\t", 6)
    return lines.where(F.col("line") != F.lit("")).select(
        *keep,
        C.sensor_code(f3).alias("sensor_code"),
        f2.alias("log_type"),
        C.reading_to_double(C.temperature_text(f5)).alias("temperature"),
        C.reading_to_double(C.vibration_text(f6)).alias("vibration"),
        C.parse_log_datetime(C.bracketed_text(f1)).alias("log_datetime"),
    )


def silver_sensor_logs(lines: DataFrame) -> DataFrame:
    """Silver readings: ``sensor_code, log_type, temperature, vibration, log_datetime``."""
    return parse_log_lines(lines)


def with_sensor_id(logs: DataFrame) -> DataFrame:
    """Adds ``sensor_id``: the sensor code read as a 64-bit integer (NULL for ``''`` or overflow)."""
    return logs.withColumn("sensor_id", C.text_to_bigint("sensor_code"))


def silver_sensor_relation(map_lines: DataFrame) -> DataFrame:
    """The bridge: every non-header, non-empty CSV line as ``(equipment_id, sensor_id)``.

    Fields are bound by position whatever the header says; a field that is
    not an optionally signed run of digits is NULL.  Repeated pairs stay.
    """
    f1, f2 = C.split_fields("line", ",", 2)
    lines = map_lines.where((F.col("line_no") != 1) & (F.col("line") != F.lit("")))
    return typed_relation(lines.select(f1.alias("equipment_id"), f2.alias("sensor_id")))


def typed_relation(fields: DataFrame) -> DataFrame:
    """The bridge from its two text fields."""
    return fields.select(*[C.text_to_bigint(c).alias(c) for c in ("equipment_id", "sensor_id")])


def parse_equipment_lines(equipment_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Equipment records of every non-empty JSON line, read by key name.

    ``equipment_id`` only when it is a JSON integer; ``name`` and
    ``group_name`` only when they are JSON strings (kept exactly as written
    after unescaping).  A line that is not a JSON object gives all NULLs.
    """
    v = C.json_object("line", *EQUIPMENT_KEYS)
    return equipment_lines.where(F.col("line") != F.lit("")).select(
        *keep,
        C.json_long(v, "equipment_id").alias("equipment_id"),
        C.json_string(v, "group_name").alias("group_name"),
        C.json_string(v, "name").alias("name"),
    )


def silver_equipment(equipment_lines: DataFrame) -> DataFrame:
    """Silver equipment: ``equipment_id, group_name, name``, one row per non-empty line."""
    return parse_equipment_lines(equipment_lines)


def gold_dim_assets(equipment: DataFrame) -> DataFrame:
    """Asset dimension: the equipment table with its key renamed; no dedup, no filter."""
    return equipment.select(F.col("equipment_id").alias("asset_id"), "name", "group_name")


def gold_fact_sensor_log(logs: DataFrame, relation: DataFrame) -> DataFrame:
    """Readings of every level enriched with their asset through the bridge.

    Inner equi-join on ``sensor_id``: unmapped readings drop out and a sensor
    with n bridge rows yields n fact rows.  The join is left to Catalyst and
    AQE: the bridge grows with the number of sensors, so it is broadcast only
    while its measured size is under the session's broadcast threshold and
    otherwise sort-merge joined with skewed partitions (a hot sensor) split.
    """
    return enrich_readings(with_sensor_id(logs), relation)


def enrich_readings(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Typed readings with an integer ``sensor_id`` joined to the bridge, gold types applied.

    ``readings`` holds ``sensor_id, log_type, temperature, vibration,
    log_datetime`` with readings as doubles or decimals.
    """
    readings = readings.where(F.col("sensor_id").isNotNull())
    bridge = relation.where(F.col("sensor_id").isNotNull()).select("equipment_id", "sensor_id")
    joined = readings.join(bridge, "sensor_id", "inner")
    return joined.select(
        "sensor_id",
        F.col("equipment_id").alias("asset_id"),
        C.to_gold_reading("temperature").alias("temperature"),
        C.to_gold_reading("vibration").alias("vibration"),
        "log_type",
        "log_datetime",
        F.to_date("log_datetime").alias("log_date"),
    )


def failures(fact: DataFrame) -> DataFrame:
    """Fact rows whose level is exactly ``ERROR``."""
    return fact.where(C.is_failure("log_type"))


class MappedReadings(NamedTuple):
    """The fact before its join: typed readings with ``sensor_id``, and the bridge that maps them to assets."""

    readings: DataFrame
    relation: DataFrame


def bridge_copies(relation: DataFrame) -> DataFrame:
    """Distinct pairs of the bridge as ``sensor_id, asset_id, copies``: how often each pair is listed."""
    return (relation.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id", F.col("equipment_id").alias("asset_id")).agg(F.count(F.lit(1)).alias("copies")))


def count_failures(fact: DataFrame | MappedReadings, *keys: str) -> DataFrame:
    """``failures`` per ``keys``, which are columns of the fact or ``log_hour``, the start of the event's hour.

    Before its join, the fact is counted per sensor first, so the bridge join sees
    counts instead of failure rows and a hot sensor is reduced on the map side.
    """
    def counted(rows: DataFrame, by: list[str]) -> DataFrame:
        if "log_hour" in by:
            rows = rows.where(F.col("log_datetime").isNotNull()).withColumn("log_hour", F.window("log_datetime", "1 hour")["start"])
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("failures"))

    if isinstance(fact, DataFrame):
        return counted(failures(fact), list(keys))
    readings = failures(fact.readings).where(F.col("sensor_id").isNotNull()).withColumn("log_date", F.to_date("log_datetime"))
    per_sensor = counted(readings, ["sensor_id"] + [k for k in keys if k not in ("sensor_id", "asset_id")])
    return (per_sensor.join(bridge_copies(fact.relation), "sensor_id").groupBy(*keys)
            .agg(F.sum(F.col("failures") * F.col("copies")).cast("long").alias("failures")))


def star_failure_counts(fact: DataFrame | MappedReadings, dim: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Failures counted per ``asset_id`` (and ``keys`` of the fact), then joined to the dimension.

    Gives one row per matching dimension row with ``failures``, the number of
    star-joined rows it stands for.  Counting before the join is a
    combinable aggregate, so the join sees one row per asset (and key)
    instead of every failure row, whether or not the dimension is small
    enough to broadcast.
    """
    counts = count_failures(fact, "asset_id", *keys).where(F.col("asset_id").isNotNull())
    d = dim.where(F.col("asset_id").isNotNull()).select("asset_id", "name", "group_name")
    return counts.join(d, "asset_id", "inner")


class Layers:
    """The silver and gold tables of one landed folder, as lazy DataFrames.

    ``raw_dir`` holds the landed tables (``sensor_log_lines`` and friends).
    Properties are built on first use and share one plan per session.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.raw_dir, name)

    @cached_property
    def log_lines(self) -> DataFrame:
        return self.landed("sensor_log_lines")

    @cached_property
    def map_lines(self) -> DataFrame:
        return self.landed("sensor_map_lines")

    @cached_property
    def equipment_lines(self) -> DataFrame:
        return self.landed("equipment_lines")

    @cached_property
    def exports(self) -> DataFrame:
        return self.landed("equipment_exports")

    @cached_property
    def logs(self) -> DataFrame:
        return silver_sensor_logs(self.log_lines)

    @cached_property
    def relation(self) -> DataFrame:
        return silver_sensor_relation(self.map_lines)

    @cached_property
    def equipment(self) -> DataFrame:
        return silver_equipment(self.equipment_lines)

    @cached_property
    def dim(self) -> DataFrame:
        return gold_dim_assets(self.equipment)

    @cached_property
    def fact(self) -> DataFrame:
        return gold_fact_sensor_log(self.logs, self.relation)

    @cached_property
    def mapped(self) -> MappedReadings:
        """The fact before its join, for answers that count first."""
        return MappedReadings(self.logs_with_id, self.relation)

    @cached_property
    def logs_with_id(self) -> DataFrame:
        """Silver readings with the integer ``sensor_id`` (NULL when the code does not read)."""
        return with_sensor_id(self.logs)


class StoredLayers:
    """The silver and gold tables as written by the refresh jobs, read from ``warehouse``.

    Analyses take the same DataFrames from here as from :class:`Layers`, but
    read the stored Parquet tables instead of re-parsing raw lines, so a
    filter on ``log_date`` prunes fact partitions and only the columns a
    query uses are read.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        from plantwatch import schemas
        from plantwatch.sources.tables import scan_table, table_path

        def read(name: str) -> DataFrame:
            return scan_table(spark, table_path(warehouse, name), schemas.TABLES[name])

        self.spark = spark
        self.logs = read("silver.tbl_equipment_failure_sensors")
        self.relation = read("silver.tbl_equipment_sensors_relation")
        self.equipment = read("silver.tbl_equipments")
        self.dim = read("gold.dm_assets")
        self.fact = read("gold.fact_sensor_log")
        self.logs_with_id = with_sensor_id(self.logs)


# Reference SQL (DuckDB dialect) for the same tables, over views named like the
# landed tables.  Each constant is the body of a CTE; they are stitched together
# with :func:`with_layers` so that a query's reference SQL reads from
# ``silver_logs``, ``silver_relation``, ``silver_equipment``, ``dim`` and ``fact``.
PARSED_LOG_LINES_SQL = r"""
SELECT file_path, file_modified,
       regexp_extract(f3, 'sensor\[(\d+)\]:', 1) AS sensor_code,
       f2 AS log_type,
       CASE WHEN t <> 'err' AND regexp_matches(trim(t), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            THEN TRY_CAST(trim(t) AS DOUBLE) END AS temperature,
       CASE WHEN v <> 'err' AND regexp_matches(trim(v), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            THEN TRY_CAST(trim(v) AS DOUBLE) END AS vibration,
       CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                 THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_matches(d, '^\d{4}/\d{2}/\d{1,2}$')
                 THEN try_strptime(d, '%Y/%m/%d') END AS log_datetime
FROM (
  SELECT *, split_part(f5, ',', 1) AS t, replace(f6, ')', '') AS v,
         regexp_extract(f1, '\[(.*?)\]', 1) AS d
  FROM (
    SELECT file_path, file_modified, nullif(p[1], '') AS f1, nullif(p[2], '') AS f2, nullif(p[3], '') AS f3,
           nullif(p[5], '') AS f5, nullif(p[6], '') AS f6
    FROM (SELECT file_path, file_modified, string_split(line, chr(9)) AS p FROM sensor_log_lines WHERE line <> '')
  )
)
"""

SILVER_SENSOR_LOGS_SQL = (
    "SELECT sensor_code, log_type, temperature, vibration, log_datetime FROM (" + PARSED_LOG_LINES_SQL + ")")

SILVER_SENSOR_RELATION_SQL = r"""
SELECT CASE WHEN regexp_matches(a, '^[+-]?\d+$') THEN TRY_CAST(a AS BIGINT) END AS equipment_id,
       CASE WHEN regexp_matches(b, '^[+-]?\d+$') THEN TRY_CAST(b AS BIGINT) END AS sensor_id
FROM (SELECT nullif(p[1], '') AS a, nullif(p[2], '') AS b
      FROM (SELECT string_split(line, ',') AS p FROM sensor_map_lines
            WHERE line_no <> 1 AND line <> ''))
"""

SILVER_EQUIPMENT_SQL = r"""
SELECT CASE WHEN json_type(j -> 'equipment_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(j ->> 'equipment_id' AS BIGINT) END AS equipment_id,
       CASE WHEN json_type(j -> 'group_name') = 'VARCHAR' THEN j ->> 'group_name' END AS group_name,
       CASE WHEN json_type(j -> 'name') = 'VARCHAR' THEN j ->> 'name' END AS name
FROM (SELECT CASE WHEN json_type(try(json(line))) = 'OBJECT' THEN try(json(line)) END AS j
      FROM equipment_lines WHERE line <> '')
"""

GOLD_DIM_ASSETS_SQL = """
SELECT equipment_id AS asset_id, name, group_name FROM silver_equipment
"""

GOLD_FACT_SENSOR_LOG_SQL = """
SELECT l.sensor_id, r.equipment_id AS asset_id,
       TRY_CAST(CAST(l.temperature AS VARCHAR) AS DECIMAL(10,3)) AS temperature,
       TRY_CAST(CAST(l.vibration AS VARCHAR) AS DECIMAL(10,3)) AS vibration,
       l.log_type, l.log_datetime, CAST(l.log_datetime AS DATE) AS log_date
FROM (SELECT *, CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END AS sensor_id
      FROM silver_logs) l
JOIN silver_relation r ON l.sensor_id = r.sensor_id
"""


def with_layers(select_sql: str, recursive: bool = False) -> str:
    """Prefix ``select_sql`` with the silver and gold layers as CTEs (DuckDB dialect)."""
    return ("WITH RECURSIVE" if recursive else "WITH") + (
        " silver_logs AS (" + SILVER_SENSOR_LOGS_SQL + "),\n"
        "silver_relation AS (" + SILVER_SENSOR_RELATION_SQL + "),\n"
        "silver_equipment AS (" + SILVER_EQUIPMENT_SQL + "),\n"
        "dim AS (" + GOLD_DIM_ASSETS_SQL + "),\n"
        "fact AS (" + GOLD_FACT_SENSOR_LOG_SQL + ")\n" + select_sql
    )
