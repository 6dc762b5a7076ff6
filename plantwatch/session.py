"""Session settings and shared locations.

Library functions never change the caller's session.  They read two shared
locations from it:

* ``spark.checkpoint.dir`` -- where lineage is cut with ``DataFrame.checkpoint``
  and where streaming checkpoints live; on a cluster this is the shared folder
  the cluster names, never a machine-local one;
* ``spark.plantwatch.warehouse`` (falling back to ``spark.sql.warehouse.dir``) --
  where jobs write the silver and gold tables when no explicit path is given.

:func:`build_session` is for command-line use and tests; it applies the
settings the jobs are tuned for (AQE with skew-join splitting, UTC, no UI).
"""

from __future__ import annotations


from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.plantwatch.warehouse"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plantwatch", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` only when none is set (tests)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(root or fallback)
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse folder for job outputs named by the session."""
    return spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
