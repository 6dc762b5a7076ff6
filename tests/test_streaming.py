"""Streaming jobs: final results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantwatch.plans.layers import Layers
from plantwatch.streaming import jobs
from tests.conftest import normalized, scale_dir


def land(folder: str, landing: str, only=None) -> list[str]:
    """Write one Parquet file per landed log file, oldest first, with its landing time as mtime."""
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(os.path.join(folder, "sensor_log_lines.parquet"))
    files = sorted(table.group_by(["file_path"]).aggregate([("file_modified", "max")]).to_pylist(),
                   key=lambda r: (r["file_modified_max"], r["file_path"]))
    written = []
    for i, f in enumerate(files):
        if only is not None and i not in only:
            continue
        path = os.path.join(landing, f"{i:06d}.parquet")
        pq.write_table(table.filter(pc.equal(table["file_path"], f["file_path"])), path)
        secs = f["file_modified_max"].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (secs, secs))
        written.append(path)
    return written


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_stream_fact_survives_restart(spark, scratch):
    raw = scale_dir("sf0.001")
    lay = Layers(spark, raw)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    land(raw, landing, only=set(range(10)))
    jobs.stream_fact(spark, landing, lay.relation, out, ckpt)
    land(raw, landing, only=set(range(10, 40)))
    jobs.stream_fact(spark, landing, lay.relation, out, ckpt)
    final = jobs.stream_fact(spark, landing, lay.relation, out, ckpt)
    assert _rows(final) == _rows(lay.fact)


def test_stream_dedup_keeps_first_arrival(spark, scratch):
    raw = scale_dir("odd")
    landing = os.path.join(scratch, "landing")
    land(raw, landing)
    got = jobs.stream_line_dedup(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    lines = Layers(spark, raw).log_lines.where(F.col("line") != "")
    want = lines.groupBy("line").agg(F.min(F.struct("file_modified", "file_path")).alias("m")).select(
        "line", F.col("m.file_path"), F.col("m.file_modified"))
    assert _rows(got) == _rows(want)


def test_hourly_late_rows_follow_the_watermark(spark, scratch):
    raw = scale_dir("sf0.001")
    lay = Layers(spark, raw)
    landing = os.path.join(scratch, "landing")
    land(raw, landing)
    got = jobs.stream_hourly_failures(spark, landing, lay.relation, os.path.join(scratch, "state"),
                                      os.path.join(scratch, "ckpt"))
    # Brute force: walk files in landing order and drop rows before the previous maximum minus two hours.
    fact_rows = []
    files = sorted({(r["file_modified"], r["file_path"]) for r in lay.log_lines.select(
        "file_modified", "file_path").distinct().collect()})
    seen_max = None
    from plantwatch.plans.layers import gold_fact_sensor_log, silver_sensor_logs
    for fm, fp in files:
        part = gold_fact_sensor_log(silver_sensor_logs(lay.log_lines.where(F.col("file_path") == fp)),
                                    lay.relation).collect()
        for r in part:
            t = r["log_datetime"]
            if t is None:
                continue
            if seen_max is not None and t < seen_max - dt.timedelta(hours=2):
                continue
            if r["log_type"] == "ERROR":
                fact_rows.append((r["asset_id"], t.replace(minute=0, second=0)))
        times = [r["log_datetime"] for r in part if r["log_datetime"] is not None]
        if times:
            seen_max = max([seen_max] + times) if seen_max else max(times)
    want = {}
    for a, h in fact_rows:
        want[(a, h)] = want.get((a, h), 0) + 1
    assert sorted((r["asset_id"], r["window_start"], r["failures"]) for r in got.collect()) == sorted(
        (a, h, n) for (a, h), n in want.items())


def test_sliding_windows_survive_restart(spark, scratch):
    from tests.conftest import duck_over

    raw = scale_dir("sf0.001")
    lay = Layers(spark, raw)
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    land(raw, landing, only=set(range(12)))
    jobs.stream_sliding_failures(spark, landing, lay.relation, lay.dim, state, ckpt)
    land(raw, landing, only=set(range(12, 40)))
    got = jobs.stream_sliding_failures(spark, landing, lay.relation, lay.dim, state, ckpt)
    want = duck_over(raw).execute(jobs.STREAMING_SLIDING_FAILURES_SQL).fetchall()
    assert _rows(got) == normalized(want)


def test_each_alert_written_once(spark, scratch):
    raw = scale_dir("sf0.01")
    lay = Layers(spark, raw)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(raw, landing)
    got = jobs.stream_failure_alerts(spark, landing, lay.relation, state, os.path.join(scratch, "ckpt"), threshold=3)
    alerts = spark.read.parquet(os.path.join(state, "alerts"))
    keys = [(r["asset_id"], r["window_start"]) for r in alerts.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r["asset_id"], r["window_start"]) for r in got.collect()}
    f = lay.fact.where((F.col("log_type") == "ERROR") & F.col("log_datetime").isNotNull() & F.col("asset_id").isNotNull())
    exact = f.groupBy("asset_id", F.window("log_datetime", "10 minutes").alias("w")).count().where("count >= 3")
    assert set(keys) == {(r["asset_id"], r["w"]["start"]) for r in exact.collect()}


def _made_up_landing(folder: str) -> str:
    """Three small files made up for the test; the last one brings a late failure and lines that came before."""
    times = (["1:0:0", "1:20:0"], ["5:0:0", "5:5:0"], ["5:9:0", "1:30:0", "5:0:0"])
    os.makedirs(folder)
    for i, clock in enumerate(times):
        landed, path = dt.datetime(2024, 3, 2, i), os.path.join(folder, f"{i}.parquet")
        lines = [f"[2024-03-1 {t}]\tERROR\tsensor[7]:\t(temperature\t20.5, vibration\t1)" for t in clock]
        pq.write_table(pa.table({"file_path": [f"{i}.log"] * len(lines), "file_modified": pa.array([landed] * len(lines), pa.timestamp("us")), "line": lines}), path)
        os.utime(path, (landed.timestamp(),) * 2)
    return folder


@pytest.mark.parametrize("job", [
    "stream_fact",
    "stream_failure_sessions",
    "stream_failure_alerts",
    "stream_hourly_failures",
    "stream_sensor_state",
    "stream_line_dedup",
    "stream_sliding_failures",
])
def test_small_files_share_a_batch_and_give_the_same_rows(spark, scratch, monkeypatch, job):
    bridge = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "equipment_id long, sensor_id long")
    dim = spark.createDataFrame([(1, "a", "g"), (2, "b", "g")], "asset_id long, name string, group_name string")
    extra = {"stream_sliding_failures": (bridge, dim), "stream_line_dedup": (), "stream_sensor_state": ()}.get(job, (bridge,))
    landing, rows = _made_up_landing(os.path.join(scratch, "landing")), []
    for name, size, batches in (("together", jobs.BATCH_SIZE, 1), ("apart", 1, 3)):
        monkeypatch.setattr(jobs, "BATCH_SIZE", size)
        progress = os.path.join(scratch, name, "progress")
        options = {"threshold": 2} if job == "stream_failure_alerts" else {}
        rows.append(_rows(getattr(jobs, job)(spark, landing, *extra, os.path.join(scratch, name, "tables"), progress, **options)))
        assert len([x for x in os.listdir(os.path.join(progress, "commits")) if x.isdigit()]) == batches
    assert rows[0] and rows[0] == rows[1]


def test_only_lines_with_the_failure_level_are_taken_apart(spark):
    # made-up lines: the level in its field, elsewhere in the line, and not at all
    lines = [f"[2024-03-1 1:0:{i}]\t{level}\tsensor[7]:\t(temperature\t{t}, vibration\t1)" for i, (level, t) in
             enumerate([("ERROR", "20"), ("INFO", "ERROR"), ("INFO", "20"), (" ERROR", "20"), ("ERROR", "err")])]
    batch = spark.createDataFrame([("a.log", dt.datetime(2024, 3, 2), x) for x in lines], "file_path string, file_modified timestamp_ntz, line string")
    failures = jobs._failure_facts(batch, spark.createDataFrame([(1, 7)], "equipment_id long, sensor_id long"))
    assert sorted(r["log_datetime"].second for r in failures.collect()) == [0, 4]
    assert "Contains(line" in failures._jdf.queryExecution().analyzed().toString()
