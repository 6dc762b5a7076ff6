"""Warehouse table readers and writers (Parquet).

Tables live under a warehouse folder as ``<warehouse>/<layer>/<table>``.
Writers check the DataFrame against the declared schema *by column name*
before writing, so a misspelt or missing column fails the job instead of
silently becoming NULL, and columns are written in declared order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.session import checkpoint_root


class SchemaMismatch(ValueError):
    """A DataFrame does not fit the declared schema of the table it is written to."""


def table_path(warehouse: str, name: str) -> str:
    """Location of table ``layer.table`` under ``warehouse``."""
    layer, table = name.split(".", 1)
    return os.path.join(warehouse, layer, table)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check ``df`` against ``schema`` by column name and order its columns as declared.

    Raises :class:`SchemaMismatch` on a missing, extra or differently typed column.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if have[n] != want[n])
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"missing={missing} extra={extra} "
            f"wrong_type={[(n, have[n].simpleString(), want[n].simpleString()) for n in wrong]}")
    return df.select(*[f.name for f in schema.fields])


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table; with ``schema`` as declared, also if it holds no file or only null partitions."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def clustered_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The ``rebalance`` hint shuffles rows by the partition columns and lets
    AQE size the tasks: a large day is split over several tasks (and
    files) and small days are coalesced, so each partition folder gets a few
    well-sized files instead of one small file per upstream task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, schema: T.StructType,
                    partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``.

    Static partition overwrite: every existing partition is removed first, so
    a day that left the source leaves no stale partition behind.
    """
    out = clustered_for_write(conform(df, schema), partition_by)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType,
                         partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay untouched."""
    out = clustered_for_write(conform(df, schema), partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    out = conform(df, schema)
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def stored_once(df: DataFrame) -> DataFrame:
    """The same rows, computed now and stored in the session's shared folder, for jobs that read them several times."""
    path = os.path.join(checkpoint_root(df.sparkSession), f"rows-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_partition(spark: SparkSession, path: str, schema: T.StructType, column: str, value: object) -> None:
    """Replace one partition of the table at ``path`` by one without rows."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    none = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    none.write.mode("overwrite").parquet(os.path.join(path, f"{column}={folder}"))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Save ``df`` as one CSV file with a header, rows in ``order_by`` order.

    One writer task sorts and writes the final, already reduced result.  White space
    around texts is kept, and an empty text is written as ``""``, a null as nothing.
    """
    (df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_by])
     .write.mode("overwrite").option("header", True).option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def register_tables(spark: SparkSession, warehouse: str, tables: dict[str, T.StructType],
                    partitions: dict[str, Sequence[str]] | None = None, prefix: str = "") -> list[str]:
    """Register stored tables in the session catalog so they can be read by name.

    Each ``layer.table`` becomes an external Parquet table ``{prefix}layer.table``
    over ``<warehouse>/layer/table`` with its declared columns; partitioned
    tables list their partition columns in ``partitions``.  Existing
    registrations are kept.  Returns the registered names.
    """
    names = []
    for name, schema in tables.items():
        layer, table = name.split(".", 1)
        db = f"{prefix}{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = list((partitions or {}).get(name, ()))
        part_sql = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
        location = table_path(warehouse, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({cols}) USING parquet{part_sql} "
                  f"LOCATION '{location}'")
        if parts:
            spark.sql(f"ALTER TABLE `{db}`.`{table}` RECOVER PARTITIONS")
        names.append(f"{db}.{table}")
    return names


def read_registered(spark: SparkSession, name: str) -> DataFrame:
    """A whole registered table by name (for example ``gold.fact_sensor_log``)."""
    return spark.table(name)
