"""Laws of the table-writing jobs: idempotent reruns, no stale days, partial refresh, schema checks."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantwatch import schemas
from plantwatch.plans import quality, refresh
from plantwatch.plans.layers import Layers
from plantwatch.sources.tables import SchemaMismatch, overwrite_table, scan_table, table_path
from tests.conftest import normalized, scale_dir


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def _tables(spark, wh):
    return {name: _rows(scan_table(spark, table_path(wh, name), schema)) for name, schema in schemas.TABLES.items()}


def test_full_refresh_is_idempotent(spark, scratch):
    wh = os.path.join(scratch, "wh")
    refresh.full_refresh(spark, scale_dir("sf0.001"), wh)
    first = _tables(spark, wh)
    refresh.full_refresh(spark, scale_dir("sf0.001"), wh)
    assert _tables(spark, wh) == first


def test_fewer_days_leave_no_stale_partition(spark, scratch):
    wh = os.path.join(scratch, "wh")
    refresh.full_refresh(spark, scale_dir("sf0.001"), wh)
    fewer = os.path.join(scratch, "fewer")
    os.makedirs(fewer)
    for name in ("sensor_map_lines", "equipment_lines", "equipment_exports"):
        pq.write_table(pq.read_table(os.path.join(scale_dir("sf0.001"), f"{name}.parquet")),
                       os.path.join(fewer, f"{name}.parquet"))
    logs = pq.read_table(os.path.join(scale_dir("sf0.001"), "sensor_log_lines.parquet"))
    paths = logs["file_path"].cast("string")
    kept = logs.filter(pc.match_substring(paths, "/2024-03-0"))
    pq.write_table(kept, os.path.join(fewer, "sensor_log_lines.parquet"))
    refresh.full_refresh(spark, fewer, wh)
    stored = scan_table(spark, table_path(wh, "gold.fact_sensor_log"), schemas.GOLD_FACT_SENSOR_LOG)
    assert _rows(stored) == _rows(Layers(spark, fewer).fact)
    days = {p for p in os.listdir(table_path(wh, "gold.fact_sensor_log")) if p.startswith("log_date=")}
    expected = {r[0] for r in Layers(spark, fewer).fact.select("log_date").distinct().collect()}
    assert len(days) == len(expected)


def test_partial_refresh_equals_full_rebuild(spark, scratch):
    wh = os.path.join(scratch, "wh")
    raw = scale_dir("sf0.001")
    refresh.full_refresh(spark, raw, wh)
    touched = refresh.fact_days_refresh(spark, raw, since="2024-03-25 00:00:00", warehouse=wh)
    fact = Layers(spark, raw).fact
    stored = scan_table(spark, table_path(wh, "gold.fact_sensor_log"), schemas.GOLD_FACT_SENSOR_LOG)
    assert _rows(stored) == _rows(fact)
    days = {r[0] for r in touched.select("log_date").distinct().collect()}
    assert days and len(days) < fact.select("log_date").distinct().count()
    assert _rows(touched) == _rows(fact.where(F.col("log_date").isin(*[d for d in days if d is not None])
                                              | (F.col("log_date").isNull() if None in days else F.lit(False))))


def test_partial_refresh_leaves_other_days_alone(spark, scratch):
    raw, path = scale_dir("sf0.001"), table_path(scratch, "gold.fact_sensor_log")

    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    # nothing is stored yet, so the files landed before come first, and only touched days are written again
    refresh.fact_days_refresh(spark, raw, since="2024-03-25 00:00:00", warehouse=scratch)
    want = _rows(Layers(spark, raw).fact)
    assert _rows(scan_table(spark, path, schemas.GOLD_FACT_SENSOR_LOG)) == want
    before = files()
    touched = refresh.fact_days_refresh(spark, raw, since="2024-03-30 00:00:00", warehouse=scratch)
    days = {str(r[0]) for r in touched.select("log_date").distinct().collect()}
    kept = {f for f in before if not any(f"log_date={d}/" in f for d in days | {"__HIVE_DEFAULT_PARTITION__"})}
    assert kept and all(files().get(f) == before[f] for f in kept)
    assert _rows(scan_table(spark, path, schemas.GOLD_FACT_SENSOR_LOG)) == want


def test_write_checks_columns_by_name(spark, scratch):
    df = spark.createDataFrame([(1, "a", "g")], "equipment_id long, name string, grup_name string")
    with pytest.raises(SchemaMismatch):
        overwrite_table(df, os.path.join(scratch, "t"), schemas.SILVER_EQUIPMENTS)


def test_table_readers_round_trip(spark, scratch):
    wh = os.path.join(scratch, "wh")
    out = refresh.write_silver_equipment(spark, scale_dir("odd"), wh)
    assert _rows(out) == _rows(Layers(spark, scale_dir("odd")).equipment)


def test_command_line_full_refresh(spark, scratch, capsys):
    from plantwatch.__main__ import main

    wh = os.path.join(scratch, "wh")
    assert main(["full-refresh", "--raw", scale_dir("sf0.001"), "--warehouse", wh]) == 0
    out = capsys.readouterr().out
    assert f"gold fact rows: {Layers(spark, scale_dir('sf0.001')).fact.count()}" in out


def test_ingest_audit_logs_each_landed_file_once(spark, scratch):
    lines = Layers(spark, scale_dir("sf0.001")).log_lines
    latest = lines.agg(F.max("file_modified")).first()[0]
    wh, early = os.path.join(scratch, "wh"), os.path.join(scratch, "early")
    lines.where(F.col("file_modified") < F.lit(latest)).write.parquet(os.path.join(early, "sensor_log_lines.parquet"))
    logged = []
    for raw in (early, early, scale_dir("sf0.001")):
        audit = quality.file_ingest_audit(spark, raw, wh)
        log = spark.read.parquet(table_path(wh, "quality.ingest_log"))
        assert _rows(log.select(*audit.columns)) == _rows(audit)
        logged.append(log.count())
    assert logged[0] == logged[1] < logged[2]
