"""Structured Streaming jobs over landed log lines.

The stream source is a landing folder that receives one file per landed log
file, each holding that file's rows in the ``sensor_log_lines`` layout
(``file_path, file_modified, line``).  Files are taken oldest first, so batches
follow landing order, and as many at once as ``BATCH_SIZE`` allows: a backlog of
many small files takes a few micro-batches, not one per file.  No result depends
on which files share a batch.

Every job keeps its progress in a checkpoint folder and survives restarts:

* :func:`stream_fact` appends gold fact rows through Spark's file sink,
  whose commit log makes the output exactly-once;
* :func:`stream_sensor_state` uses Spark's own streaming aggregation;
* :func:`stream_line_dedup` compares each batch with the lines written before it;
* :func:`stream_sliding_failures` and :func:`stream_failure_alerts` keep
  running window counts in Spark's aggregation state and write the windows
  each batch changed under ``batch_id=N``;
* :func:`stream_hourly_failures` and :func:`stream_failure_sessions` run in
  ``foreachBatch`` and keep their state as per-batch partial aggregates
  written under ``batch_id=N``.  A
  replayed batch overwrites its own partition, so a restart neither loses
  nor repeats rows, and results are sums over the partials, which are
  pre-aggregated and small next to the input.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch import schemas
from plantwatch.functions.cleaning import FAILURE_LEVEL, is_failure, ntz_literal
from plantwatch.operators.sequence import gap_sessions
from plantwatch.plans.layers import (
    PARSED_LOG_LINES_SQL,
    bridge_copies,
    gold_fact_sensor_log,
    parse_log_lines,
    silver_sensor_logs,
    with_layers,
    with_sensor_id,
)

#: Bytes of files that one micro-batch takes at most.
BATCH_SIZE = 512 << 20
LATE_AFTER_SECONDS = 2 * 3600
ALERT_THRESHOLD = 20
DEDUP_TABLE = "line string, file_path string, file_modified timestamp_ntz, digest binary, batch_id int"


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a stream of log lines, oldest files first, up to ``BATCH_SIZE`` per micro-batch."""
    return (spark.readStream.schema(schemas.SENSOR_LOG_LINES)
            .option("maxBytesPerTrigger", BATCH_SIZE).option("latestFirst", False)
            .option("recursiveFileLookup", True).parquet(landing_dir))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's partial result to ``path/batch_id=N``, replacing it on replay."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def stream_fact(spark: SparkSession, landing_dir: str, relation: DataFrame, out_dir: str,
                checkpoint: str) -> DataFrame:
    """Append gold fact rows for every landed line, partitioned by ``log_date``.

    The bridge is a static DataFrame held fixed for the run (stream-static
    join).  Returns the fact table written so far.
    """
    fact = gold_fact_sensor_log(silver_sensor_logs(read_landing(spark, landing_dir)), static_side(relation))
    _run(fact.writeStream.format("parquet").option("path", out_dir).partitionBy("log_date")
         .outputMode("append"), checkpoint)
    return spark.read.schema(schemas.GOLD_FACT_SENSOR_LOG).parquet(out_dir).select(
        *[f.name for f in schemas.GOLD_FACT_SENSOR_LOG.fields])


def stream_line_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep the first arrival of each distinct non-empty line text.

    What was written for earlier batches is the job's memory: a new batch is
    first reduced to its own first arrivals, and lines written before are left
    out.  Lines are compared by their SHA-256 digest (32 bytes, whatever the
    line's length).  No time bounds that memory, because lines without a time,
    and repeats days apart, must still be recognised.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        first = batch.where(F.col("line") != "").groupBy("line").agg(F.min(F.struct("file_modified", "file_path")).alias("f"))
        new = first.select("line", "f.file_path", "f.file_modified", F.unhex(F.sha2("line", 256)).alias("digest"))
        if batch_id:
            earlier = _read_or_empty(spark, out_dir, DEDUP_TABLE).where(F.col("batch_id") < batch_id)
            new = new.join(earlier.select("digest"), "digest", "left_anti").select(*new.columns)
        _write_partial(new, out_dir, batch_id)

    _run(read_landing(spark, landing_dir).writeStream.foreachBatch(process), checkpoint)
    return _read_or_empty(spark, out_dir, DEDUP_TABLE).select("line", "file_path", "file_modified")


def stream_sensor_state(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str) -> DataFrame:
    """Each sensor's latest reading, running failure count and line count, upserted every batch.

    Spark's streaming aggregation keeps one running row per sensor; each
    batch's changed rows (update mode) replace theirs in the state table.
    """
    logs = with_sensor_id(silver_sensor_logs(read_landing(spark, landing_dir))).where(
        F.col("sensor_id").isNotNull())
    latest = F.max(F.when(F.col("log_datetime").isNotNull(),
                          F.struct("log_datetime", "log_type", "temperature", "vibration")))
    agg = logs.groupBy("sensor_id").agg(
        latest.alias("_s"), F.count(F.when(is_failure("log_type"), 1)).alias("failures"),
        F.count(F.lit(1)).alias("lines"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sensor_id", F.lit(batch_id).alias("_batch"), "_s", "failures", "lines")
        _write_partial(rows, state_dir, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    versions = spark.read.parquet(state_dir)
    current = versions.groupBy("sensor_id").agg(F.max(F.struct("batch_id", "_s", "failures", "lines")).alias("_v"))
    return current.where(F.col("_v._s").isNotNull()).select(
        "sensor_id", F.col("_v._s.log_datetime").alias("last_seen"), F.col("_v._s.log_type").alias("log_type"),
        F.col("_v._s.temperature").alias("temperature"), F.col("_v._s.vibration").alias("vibration"),
        F.col("_v.failures").alias("failures"), F.col("_v.lines").alias("lines"))


def static_side(df: DataFrame) -> DataFrame:
    """Persist a static table joined to every micro-batch, so it is read and parsed once per run."""
    return df.persist()


def _failure_facts(batch: DataFrame, relation: DataFrame) -> DataFrame:
    """Fact rows of failures with a time; only lines that hold the failure level anywhere are taken apart."""
    fact = gold_fact_sensor_log(silver_sensor_logs(batch.where(F.contains("line", F.lit(FAILURE_LEVEL)))), relation)
    return fact.where(is_failure("log_type") & F.col("log_datetime").isNotNull())


def stream_hourly_failures(spark: SparkSession, landing_dir: str, relation: DataFrame, state_dir: str,
                           checkpoint: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Failures per asset and event-time hour, dropping rows later than the watermark.

    The watermark for a file is the greatest event time of all earlier files
    minus ``late_after_seconds``; a row strictly before it is dropped.  Files
    that share a batch are put in landing order by a table of one row per file.
    Each batch stores its kept counts per ``(asset, hour)`` and its greatest
    event time; a window is emitted (to ``final``) once, in the batch whose
    watermark first passes its end.  Returns all windows with kept failures once
    the input is processed.
    """
    bridge = static_side(bridge_copies(relation))
    counts_dir = os.path.join(state_dir, "counts")
    progress_dir = os.path.join(state_dir, "progress")
    final_dir = os.path.join(state_dir, "final")
    last = {"batch": None, "max": None}

    def earlier_max(batch_id: int):
        # The previous batch's maximum is kept in memory; after a restart it is read from the stored progress.
        if last["batch"] == batch_id - 1:
            return last["max"]
        progress = _read_or_empty(spark, progress_dir, "max_event timestamp_ntz, batch_id long")
        return progress.where(F.col("batch_id") < batch_id).agg(F.max("max_event")).first()[0]

    def watermark(t):
        return None if t is None else t - dt.timedelta(seconds=late_after_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = earlier_max(batch_id)
        readings = with_sensor_id(parse_log_lines(batch, keep=("file_path", "file_modified"))).where("log_datetime IS NOT NULL")
        rows = readings.join(bridge, "sensor_id").select("file_path", "file_modified", "asset_id", "copies", "log_datetime",
                                                         is_failure("log_type").alias("failed")).persist()
        landed_before = Window.orderBy("file_modified", "file_path").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.lit(None).cast("timestamp_ntz") if earlier is None else ntz_literal(earlier)
        files = rows.groupBy("file_path", "file_modified").agg(F.max("log_datetime").alias("newest")).select(
            "file_path", "file_modified", "newest", F.greatest(seen, F.max("newest").over(landed_before)).alias("seen"))
        batch_max = files.agg(F.max("newest")).first()[0]
        newest = max([t for t in (earlier, batch_max) if t is not None], default=None)
        _write_partial(spark.createDataFrame([(newest,)], "max_event timestamp_ntz"), progress_dir, batch_id)
        on_time = F.col("seen").isNull() | (F.timestamp_add("SECOND", F.lit(late_after_seconds), F.col("log_datetime")) >= F.col("seen"))
        kept = rows.where("failed").join(files, ["file_path", "file_modified"]).where(on_time)
        part = (kept.groupBy("asset_id", F.window("log_datetime", "1 hour").alias("w"))
                .agg(F.sum("copies").alias("failures"))
                .select("asset_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "failures"))
        _write_partial(part, counts_dir, batch_id)
        rows.unpersist()
        old_wm, new_wm = watermark(earlier), watermark(newest)
        if new_wm is not None and (old_wm is None or new_wm > old_wm):
            totals = (spark.read.parquet(counts_dir).where(F.col("batch_id") <= batch_id)
                      .groupBy("asset_id", "window_start", "window_end").agg(F.sum("failures").alias("failures")))
            closing = totals.where(F.col("window_end") <= ntz_literal(new_wm))
            if old_wm is not None:
                closing = closing.where(F.col("window_end") > ntz_literal(old_wm))
            _write_partial(closing, final_dir, batch_id)
        last.update(batch=batch_id, max=newest)

    _run(read_landing(spark, landing_dir).writeStream.foreachBatch(process), checkpoint)
    counts = _read_or_empty(spark, counts_dir, "asset_id long, window_start timestamp_ntz, "
                                               "window_end timestamp_ntz, failures long, batch_id int")
    return (counts.groupBy("asset_id", "window_start", "window_end")
            .agg(F.sum("failures").cast("long").alias("failures")))


def stream_sliding_failures(spark: SparkSession, landing_dir: str, relation: DataFrame, dim: DataFrame,
                            state_dir: str, checkpoint: str) -> DataFrame:
    """Failures per equipment group in one-hour windows sliding every 15 minutes; no rows dropped.

    Spark's streaming aggregation keeps the running count of every
    ``(group, window)`` in its state store (no watermark, since late rows
    still count); each batch writes the windows it changed (update mode)
    under ``batch_id=N`` and the latest version of each window is the result.
    """
    relation = static_side(relation)
    d = static_side(dim.where(F.col("asset_id").isNotNull()).select("asset_id", "group_name"))
    facts = _failure_facts(read_landing(spark, landing_dir), relation).where(
        F.col("asset_id").isNotNull()).join(d, "asset_id")
    agg = facts.groupBy("group_name", F.window("log_datetime", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch.select("group_name", F.col("w.start").alias("window_start"),
                                    F.col("w.end").alias("window_end"), "failures"), state_dir, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    versions = _read_or_empty(spark, state_dir, "group_name string, window_start timestamp_ntz, "
                                                "window_end timestamp_ntz, failures long, batch_id int")
    latest = versions.groupBy("group_name", "window_start", "window_end").agg(
        F.max(F.struct("batch_id", "failures")).alias("_v"))
    return latest.select("group_name", "window_start", "window_end",
                         F.col("_v.failures").cast("long").alias("failures"))


def stream_failure_alerts(spark: SparkSession, landing_dir: str, relation: DataFrame, state_dir: str,
                          checkpoint: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Alerts for assets with at least ``threshold`` failures in a fixed ten-minute window.

    Spark's streaming aggregation keeps each window's running count (no rows
    are dropped for lateness).  Each batch writes the windows it changed,
    and an alert for every changed window at or over the threshold that has
    no alert yet, so each window is alerted once; the alert table only
    holds alerting windows, which keeps that check small.  Returns the
    alerting windows with their full counts.
    """
    relation = static_side(relation)
    counts_dir = os.path.join(state_dir, "counts")
    alerts_dir = os.path.join(state_dir, "alerts")
    facts = _failure_facts(read_landing(spark, landing_dir), relation).where(F.col("asset_id").isNotNull())
    agg = facts.groupBy("asset_id", F.window("log_datetime", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures"))

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("asset_id", F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), "failures").persist()
        _write_partial(changed, counts_dir, batch_id)
        raised = _read_or_empty(spark, alerts_dir, "asset_id long, window_start timestamp_ntz, "
                                                   "window_end timestamp_ntz, failures long, batch_id int")
        earlier = raised.where(F.col("batch_id") < batch_id).select("asset_id", "window_start")
        new_alerts = changed.where(F.col("failures") >= threshold).join(
            earlier, ["asset_id", "window_start"], "left_anti")
        _write_partial(new_alerts, alerts_dir, batch_id)
        changed.unpersist()

    _run(agg.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    versions = _read_or_empty(spark, counts_dir, "asset_id long, window_start timestamp_ntz, "
                                                 "window_end timestamp_ntz, failures long, batch_id int")
    latest = versions.groupBy("asset_id", "window_start", "window_end").agg(
        F.max(F.struct("batch_id", "failures")).alias("_v"))
    return latest.select("asset_id", "window_start", "window_end",
                         F.col("_v.failures").cast("long").alias("failures")).where(F.col("failures") >= threshold)


def stream_failure_sessions(spark: SparkSession, landing_dir: str, relation: DataFrame, state_dir: str,
                            checkpoint: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Session windows of each (sensor, asset)'s failures, closed after ``gap_seconds`` of quiet.

    Each batch stores its failures reduced to fragments per gap-wide time
    bucket (all events of a bucket share a session); sessions are then the
    fragments chained across the gap, so late rows that bridge two sessions
    merge them exactly.  The fragment state is bounded by the span over the
    gap per key.
    """
    relation = static_side(relation)
    bucket = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                      F.col("log_datetime")) / F.lit(gap_seconds))

    def process(batch: DataFrame, batch_id: int) -> None:
        f = _failure_facts(batch, relation)
        frags = f.groupBy("sensor_id", "asset_id", bucket.alias("_b")).agg(
            F.min("log_datetime").alias("first"), F.max("log_datetime").alias("last"),
            F.count(F.lit(1)).alias("n"))
        _write_partial(frags, state_dir, batch_id)

    _run(read_landing(spark, landing_dir).writeStream.foreachBatch(process), checkpoint)
    frags = _read_or_empty(spark, state_dir, "sensor_id long, asset_id long, _b long, first timestamp_ntz, "
                                             "last timestamp_ntz, n long, batch_id int")
    merged = frags.groupBy("sensor_id", "asset_id", "_b").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    points = merged.select("sensor_id", "asset_id", F.col("first").alias("t"), F.col("n").alias("w")).unionByName(
        merged.select("sensor_id", "asset_id", F.col("last").alias("t"), F.lit(0).cast("long").alias("w")))
    s = gap_sessions(points, ["sensor_id", "asset_id"], "t", gap_seconds, weight="w")
    return s.select("sensor_id", "asset_id", F.col("session_start"),
                    F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("session_last")).alias("session_end"),
                    F.col("events").alias("failures"))


# --- Reference SQL (DuckDB): the final result each job must reach once all files are processed -------------

_FACT_WITH_FILES_SQL = """
, fr AS (SELECT l.file_path, l.file_modified, l.sensor_id, r.equipment_id AS asset_id, l.log_type, l.log_datetime
         FROM (SELECT *, CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END
                         AS sensor_id FROM parsed) l
         JOIN silver_relation r ON l.sensor_id = r.sensor_id)
"""

STREAMING_HOURLY_FAILURES_SQL = with_layers(", parsed AS (" + PARSED_LOG_LINES_SQL + ")" + _FACT_WITH_FILES_SQL + """
, files AS (SELECT file_path, file_modified, MAX(log_datetime) AS m FROM fr GROUP BY ALL)
, ordered AS (SELECT *, MAX(m) OVER (ORDER BY file_modified, file_path
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM files)
SELECT asset_id, time_bucket(INTERVAL 1 HOUR, log_datetime) AS window_start,
       time_bucket(INTERVAL 1 HOUR, log_datetime) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS failures
FROM fr JOIN ordered USING (file_path, file_modified)
WHERE log_type = 'ERROR' AND log_datetime IS NOT NULL
  AND (prev IS NULL OR log_datetime >= prev - INTERVAL 2 HOUR)
GROUP BY ALL
""")

STREAMING_SLIDING_FAILURES_SQL = with_layers("""
, f AS (SELECT dim.group_name, fact.log_datetime FROM fact JOIN dim ON fact.asset_id = dim.asset_id
        WHERE fact.log_type = 'ERROR' AND fact.log_datetime IS NOT NULL)
, w AS (SELECT group_name, time_bucket(INTERVAL 15 MINUTE, log_datetime) - k * INTERVAL 15 MINUTE AS window_start
        FROM f, (SELECT unnest(range(0, 4)) AS k))
SELECT group_name, window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS failures
FROM w GROUP BY ALL
""")

STREAMING_FAILURE_ALERTS_SQL = with_layers("""
SELECT asset_id, time_bucket(INTERVAL 10 MINUTE, log_datetime) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, log_datetime) + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS failures
FROM fact WHERE log_type = 'ERROR' AND log_datetime IS NOT NULL AND asset_id IS NOT NULL
GROUP BY ALL HAVING COUNT(*) >= 20
""")

STREAMING_LINE_DEDUP_SQL = """
SELECT line, arg_min(file_path, (file_modified, file_path)) AS file_path, MIN(file_modified) AS file_modified
FROM sensor_log_lines WHERE line <> '' GROUP BY line
"""

STREAMING_SENSOR_STATE_SQL = with_layers("""
, ids AS (SELECT *, CASE WHEN regexp_matches(sensor_code, '^\\d+$') THEN TRY_CAST(sensor_code AS BIGINT) END AS sensor_id
          FROM silver_logs)
, r AS (SELECT * FROM ids WHERE sensor_id IS NOT NULL)
, latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY log_datetime DESC,
                   log_type DESC NULLS LAST, temperature DESC NULLS LAST, vibration DESC NULLS LAST) AS rn
                            FROM r WHERE log_datetime IS NOT NULL) WHERE rn = 1)
, c AS (SELECT sensor_id, COUNT(*) FILTER (WHERE log_type = 'ERROR') AS failures, COUNT(*) AS lines FROM r GROUP BY 1)
SELECT latest.sensor_id, log_datetime AS last_seen, log_type, temperature, vibration, c.failures, c.lines
FROM latest JOIN c ON latest.sensor_id = c.sensor_id
""")
