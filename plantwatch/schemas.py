"""Declared schemas of the raw inputs and of the five warehouse tables.

Schemas are fixed and never inferred.  Keys are 64-bit throughout; gold
readings are ``DECIMAL(10,3)``; event times carry no zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed raw tables: one row per line (or per exported document).
SENSOR_LOG_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

SENSOR_MAP_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EQUIPMENT_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EQUIPMENT_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("document", T.StringType()),
])

# The six tab-separated fields of a sensor log line, all read as text.
LOG_FIELDS = T.StructType([
    T.StructField("log_date", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("sensor_code", T.StringType()),
    T.StructField("temperature_label", T.StringType()),
    T.StructField("merged_value", T.StringType()),
    T.StructField("vibration_value", T.StringType()),
])

# Warehouse tables.
SILVER_EQUIPMENTS = T.StructType([
    T.StructField("equipment_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

SILVER_RELATION = T.StructType([
    T.StructField("equipment_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
])

SILVER_SENSOR_LOGS = T.StructType([
    T.StructField("sensor_code", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("vibration", T.DoubleType()),
    T.StructField("log_datetime", T.TimestampNTZType()),
])

GOLD_DIM_ASSETS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("group_name", T.StringType()),
])

GOLD_READING = T.DecimalType(10, 3)

GOLD_FACT_SENSOR_LOG = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("temperature", GOLD_READING),
    T.StructField("vibration", GOLD_READING),
    T.StructField("log_type", T.StringType()),
    T.StructField("log_datetime", T.TimestampNTZType()),
    T.StructField("log_date", T.DateType()),
])

# Table names as the warehouse knows them, with their declared schemas.
TABLES = {
    "silver.tbl_equipments": SILVER_EQUIPMENTS,
    "silver.tbl_equipment_sensors_relation": SILVER_RELATION,
    "silver.tbl_equipment_failure_sensors": SILVER_SENSOR_LOGS,
    "gold.dm_assets": GOLD_DIM_ASSETS,
    "gold.fact_sensor_log": GOLD_FACT_SENSOR_LOG,
}

# The level text that marks a failure; compared exactly.
FAILURE_LEVEL = "ERROR"
