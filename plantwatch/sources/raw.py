"""Readers for landed raw inputs.

Two forms of input are supported and give the same DataFrames downstream:

* landed *line tables*: Parquet tables holding one row per line of each
  landed file (``sensor_log_lines``, ``sensor_map_lines``,
  ``equipment_lines``) or one row per exported JSON document
  (``equipment_exports``), read with :func:`read_landed`;
* the landed *files* themselves (``*.log``, ``*.csv``, ``*.jsonl``, JSON array
  exports), read with the ``read_*_files`` functions, which turn files into the
  same line-table layout using Spark's file metadata columns.

All parsing and typing is left to :mod:`plantwatch.plans.layers`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import schemas

LANDED_TABLES = {
    "sensor_log_lines": schemas.SENSOR_LOG_LINES,
    "sensor_map_lines": schemas.SENSOR_MAP_LINES,
    "equipment_lines": schemas.EQUIPMENT_LINES,
    "equipment_exports": schemas.EQUIPMENT_EXPORTS,
    "batch_log_lines": schemas.SENSOR_LOG_LINES,
    "batch_equipment_lines": schemas.EQUIPMENT_LINES,
}


def landed_path(raw_dir: str, name: str) -> str:
    return os.path.join(raw_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``raw_dir`` and conform it to its declared schema."""
    schema = LANDED_TABLES[name]
    df = spark.read.parquet(landed_path(raw_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _with_file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
        F.col("value").alias("line"),
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.log`` files as ``(file_path, file_modified, line)``, one row per line.

    ``path`` is a folder or glob; files are split by Spark like any text
    source, so large folders scale with the cluster.
    """
    return _with_file_columns(spark.read.text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of text files as ``line``; only a line feed ends a line.  Large files are split among tasks."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(F.col("value").alias("line"))


def read_relation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sensor map CSV files as text columns ``equipment_id, sensor_id``, bound by position.

    Each file's header is skipped, whichever task reads its start.  Missing fields are NULL, further
    ones are ignored, quotes are ordinary characters, and blank lines give no row.
    """
    return (spark.read.schema("equipment_id string, sensor_id string").option("recursiveFileLookup", True)
            .option("header", True).option("lineSep", "\n").option("quote", "").option("mode", "PERMISSIVE").csv(path))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Small text files as ``(file_path, line_no, line)`` with 1-based line numbers.

    Each file is read whole (one row per file), so this is for files that fit
    a task comfortably, such as the sensor map and equipment files.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    lines = files.select(
        "file_path",
        F.posexplode(F.split(F.regexp_replace("text", r"\n$", ""), "\n", -1)).alias("pos", "line"),
    )
    return lines.select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_map_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed sensor map CSV files as ``(file_path, line_no, line)``."""
    return _numbered_lines(spark, path)


def read_equipment_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed equipment JSON Lines files as ``(file_path, line_no, line)``."""
    return _numbered_lines(spark, path)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Exported JSON array documents, one row per file, as the ``equipment_exports`` layout.

    The export id is not known from a bare file, so it is a stable hash of the
    path; ``exported_at`` is the file's modification time.
    """
    docs = spark.read.text(path, wholetext=True)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("export_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("document"),
    )


def scan_tsv_logs(spark: SparkSession, path: str) -> DataFrame:
    """Log files read as six tab-separated text columns with a fixed schema (no header).

    This is the plain delimited-file view of the logs; quoting is off so a
    stray quote is an ordinary character.  The line-table parse in
    :func:`plantwatch.plans.layers.parse_log_lines` applies the same field rules.
    """
    return (spark.read.schema(schemas.LOG_FIELDS)
            .option("sep", "\t").option("quote", "").option("header", False)
            .option("mode", "PERMISSIVE").csv(path))
