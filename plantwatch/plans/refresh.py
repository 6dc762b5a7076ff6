"""Jobs that write the silver and gold tables.

* the five table builds, each writing one table and returning what it wrote;
* :func:`full_refresh` -- the daily job: all five tables, silver before gold,
  gold only from the silver tables written by the same run;
* :func:`fact_days_refresh` -- rewrites only the fact partitions of days
  touched by files landed after a given time.

Every write is a whole-table overwrite (static partition overwrite for the
fact), so a rerun over the same inputs reproduces the same tables and a run
after an interrupted one leaves the same tables as an uninterrupted run.
Errors propagate, so a scheduler's retry can rerun the job.

The warehouse folder is an argument; when omitted it is read from the
session (``spark.plantwatch.warehouse`` or ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import schemas
from plantwatch.functions.cleaning import ntz_literal
from plantwatch.plans import layers as L
from plantwatch.plans.analyses import answer_questions, rank_sensor_failures
from plantwatch.session import warehouse_root
from plantwatch.sources.raw import read_lines, read_relation_csv
from plantwatch.sources.tables import (
    export_csv,
    overwrite_partitions,
    overwrite_table,
    register_tables,
    scan_table,
    table_exists,
    table_path,
)

SILVER_LOGS = "silver.tbl_equipment_failure_sensors"
SILVER_RELATION = "silver.tbl_equipment_sensors_relation"
SILVER_EQUIPMENTS = "silver.tbl_equipments"
GOLD_DIM = "gold.dm_assets"
GOLD_FACT = "gold.fact_sensor_log"


def _wh(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or warehouse_root(spark)


def _write_read(spark: SparkSession, df: DataFrame, warehouse: str, name: str,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    schema = schemas.TABLES[name]
    path = table_path(warehouse, name)
    overwrite_table(df, path, schema, partition_by)
    return scan_table(spark, path, schema)


def _write_fact(spark: SparkSession, fact: DataFrame, warehouse: str, source: str) -> DataFrame:
    """Write the day-partitioned fact and, in its folder, note the input that it was built from.

    Replacing the table removes the note first, so a stopped run leaves a fact without one.
    """
    stored = _write_read(spark, fact, warehouse, GOLD_FACT, ("log_date",))
    spark.createDataFrame([(source,)], "source string").coalesce(1).write.parquet(_source_note(warehouse))
    return stored


def _source_note(warehouse: str) -> str:
    return f"{table_path(warehouse, GOLD_FACT)}/_source"


def write_silver_sensor_logs(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Raw log lines to the silver readings table (one row per non-empty line)."""
    layers = L.Layers(spark, raw_dir)
    return _write_read(spark, layers.logs, _wh(spark, warehouse), SILVER_LOGS)


def write_silver_sensor_relation(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sensor map CSV lines to the silver bridge table, duplicates included."""
    layers = L.Layers(spark, raw_dir)
    return _write_read(spark, layers.relation, _wh(spark, warehouse), SILVER_RELATION)


def write_silver_equipment(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Equipment JSON lines to the silver equipment table, written by column name."""
    layers = L.Layers(spark, raw_dir)
    return _write_read(spark, layers.equipment, _wh(spark, warehouse), SILVER_EQUIPMENTS)


def write_gold_dim_assets(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The asset dimension, built from the equipment records of the landed files."""
    layers = L.Layers(spark, raw_dir)
    return _write_read(spark, layers.dim, _wh(spark, warehouse), GOLD_DIM)


def write_gold_fact_sensor_log(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The day-partitioned fact, built in one pass from the landed log lines and the bridge.

    :func:`full_refresh` instead builds it from the silver tables it has just
    written, so all five tables come from one run.
    """
    layers = L.Layers(spark, raw_dir)
    return _write_fact(spark, layers.fact, _wh(spark, warehouse), raw_dir)


def full_refresh(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all five tables from the landed files and return the gold fact.

    Order: equipment, dimension, bridge, readings, fact.  Each table is
    checked against its declared schema by column name before it is written.
    The fact is partitioned by ``log_date`` and overwritten whole, so a day no
    longer in the source leaves no partition behind.
    """
    layers = L.Layers(spark, raw_dir)
    return write_all_tables(spark, layers.equipment, layers.relation, layers.logs, _wh(spark, warehouse), raw_dir)


def write_all_tables(spark: SparkSession, equipment: DataFrame, relation: DataFrame, logs: DataFrame, warehouse: str, source: str) -> DataFrame:
    """Write the three silver tables, then the gold ones from what was written; returns the gold fact."""
    equipment = _write_read(spark, equipment, warehouse, SILVER_EQUIPMENTS)
    _write_read(spark, L.gold_dim_assets(equipment), warehouse, GOLD_DIM)
    relation = _write_read(spark, relation, warehouse, SILVER_RELATION)
    logs = _write_read(spark, logs, warehouse, SILVER_LOGS)
    return _write_fact(spark, L.gold_fact_sensor_log(logs, relation), warehouse, source)


def refresh_from_files(spark: SparkSession, logs: str, relation: str, equipment: str, warehouse: str | None = None) -> DataFrame:
    """The daily run over landed files: rebuild all five tables, then answer the four questions from them.

    ``logs``, ``relation`` and ``equipment`` are folders or globs of log, CSV and JSON Lines files.
    Large files are split among tasks.  The ranking of all sensors is also saved as one CSV with a
    header, ``exports/sensor_failure_ranking`` in the warehouse.
    """
    wh = _wh(spark, warehouse)
    write_all_tables(spark, L.silver_equipment(read_lines(spark, equipment)), L.typed_relation(read_relation_csv(spark, relation)),
                     L.silver_sensor_logs(read_lines(spark, logs)), wh, logs)
    return stored_answers(spark, wh)


def stored_answers(spark: SparkSession, warehouse: str | None = None) -> DataFrame:
    """Answer the four questions from the stored fact and dimension, and save the ranking as CSV."""
    wh = _wh(spark, warehouse)
    stored = L.StoredLayers(spark, wh)
    export_csv(rank_sensor_failures(stored.fact, stored.dim), table_path(wh, "exports.sensor_failure_ranking"), ["asset_id", "rnk"])
    return answer_questions(stored.fact, stored.dim)


def register_warehouse(spark: SparkSession, warehouse: str | None = None, prefix: str = "") -> list[str]:
    """Register the five silver and gold tables in the session catalog, read by name afterwards."""
    return register_tables(spark, _wh(spark, warehouse), schemas.TABLES, {GOLD_FACT: ["log_date"]}, prefix)


def touched_days(lines: DataFrame, relation: DataFrame, since) -> DataFrame:
    """Distinct ``log_date`` of fact rows built from lines landed after ``since`` (NULL is a day)."""
    recent = lines.where(F.col("file_modified") > ntz_literal(since))
    fact = L.gold_fact_sensor_log(L.silver_sensor_logs(recent), relation)
    return fact.select("log_date").distinct()


def fact_days_refresh(spark: SparkSession, raw_dir: str, since=None,
                      warehouse: str | None = None) -> DataFrame:
    """Rewrite the fact partitions of days touched by files landed after ``since``.

    Touched days are rebuilt from *all* lines, whatever their landing time,
    and written with dynamic partition overwrite, so every other day stays
    as it is.  If no fact from this folder is stored yet, it is first built from
    the files landed until then.
    The set of touched days is bounded by the calendar span, so it is
    broadcast to the semi-join.  Returns the fact rows of the touched days.

    ``since`` defaults to four days before the latest landing time.
    """
    wh = _wh(spark, warehouse)
    path = table_path(wh, GOLD_FACT)
    layers = L.Layers(spark, raw_dir)
    if since is None:
        since = layers.log_lines.agg(F.max("file_modified") - F.expr("INTERVAL 4 DAYS")).first()[0]
    note = _source_note(wh)
    if not table_exists(spark, note) or scan_table(spark, note).first()["source"] != raw_dir:
        landed = layers.log_lines.where(F.col("file_modified") <= ntz_literal(since))
        _write_fact(spark, L.gold_fact_sensor_log(L.silver_sensor_logs(landed), layers.relation), wh, raw_dir)
    days = touched_days(layers.log_lines, layers.relation, since).checkpoint(eager=True)
    rebuilt = layers.fact.join(F.broadcast(days), layers.fact["log_date"].eqNullSafe(days["log_date"]), "left_semi")
    overwrite_partitions(rebuilt, path, schemas.GOLD_FACT_SENSOR_LOG, ["log_date"])
    stored = scan_table(spark, path, schemas.GOLD_FACT_SENSOR_LOG)
    return stored.join(F.broadcast(days), stored["log_date"].eqNullSafe(days["log_date"]), "left_semi")


# --- (spark, raw_dir) entry points --------------------------------------------

def silver_sensor_logs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver readings table, written to the session's warehouse."""
    return write_silver_sensor_logs(spark, raw_dir)


def silver_sensor_relation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver bridge table, written to the session's warehouse."""
    return write_silver_sensor_relation(spark, raw_dir)


def silver_equipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver equipment table, written to the session's warehouse."""
    return write_silver_equipment(spark, raw_dir)


def gold_dim_assets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold asset dimension, written to the session's warehouse."""
    return write_gold_dim_assets(spark, raw_dir)


def gold_fact_sensor_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold fact, written day-partitioned to the session's warehouse."""
    return write_gold_fact_sensor_log(spark, raw_dir)


def run_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily full refresh into the session's warehouse; returns the gold fact."""
    return full_refresh(spark, raw_dir)


def run_fact_days_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Partial fact refresh of the days touched in the last four landing days."""
    return fact_days_refresh(spark, raw_dir)


# --- Reference SQL (DuckDB) ------------------------------------------------------

SILVER_SENSOR_LOGS_SQL = L.with_layers("SELECT * FROM silver_logs")
SILVER_SENSOR_RELATION_SQL = L.with_layers("SELECT * FROM silver_relation")
SILVER_EQUIPMENT_SQL = L.with_layers("SELECT * FROM silver_equipment")
GOLD_DIM_ASSETS_SQL = L.with_layers("SELECT * FROM dim")
GOLD_FACT_SENSOR_LOG_SQL = L.with_layers("SELECT * FROM fact")
