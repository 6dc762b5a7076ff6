"""Readers of landed files and catalog registration, checked by exact round trips.

The file contents below are made up for the test.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from plantwatch import schemas
from plantwatch.plans import refresh
from plantwatch.plans.layers import Layers, parse_equipment_lines, silver_sensor_logs, silver_sensor_relation
from plantwatch.sources import (
    read_equipment_files,
    read_log_files,
    read_map_files,
    read_registered,
    scan_tsv_logs,
)
from tests.conftest import normalized, scale_dir

T = "\t"
LOG_LINES = [
    f"[2024-03-05 07:08:09]{T}ERROR{T}sensor[11]:{T}(temperature{T}20.5, vibration{T}-3.25)",
    f"[2024/03/5]{T}INFO{T}sensor[0012]:{T}(temperature{T}err, vibration{T}1.0){T}retry=2",
    'a "quoted note" without tabs',
    f"[2024-03-5 7:8:9]{T}ERROR{T}sensor[13]:{T}(temperature{T}7",
]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_log_files_parse_like_line_tables(spark, scratch):
    _write(os.path.join(scratch, "logs", "day1", "gw00.log"), "\n".join(LOG_LINES[:2]) + "\n")
    _write(os.path.join(scratch, "logs", "day2", "gw00.log"), "\n".join(LOG_LINES[2:]) + "\n")
    lines = read_log_files(spark, os.path.join(scratch, "logs", "*", "*.log"))
    assert lines.columns == ["file_path", "file_modified", "line"]
    assert sorted(r["line"] for r in lines.collect()) == sorted(LOG_LINES)
    table = spark.createDataFrame([("p", None, x) for x in LOG_LINES], schemas.SENSOR_LOG_LINES)
    assert normalized(silver_sensor_logs(lines).collect()) == normalized(silver_sensor_logs(table).collect())
    tsv = scan_tsv_logs(spark, os.path.join(scratch, "logs", "*", "*.log"))
    assert tsv.columns == [f.name for f in schemas.LOG_FIELDS.fields]
    quoted = [r for r in tsv.collect() if r["log_date"] and r["log_date"].startswith("a ")]
    assert quoted and quoted[0]["log_date"] == 'a "quoted note" without tabs'


def test_map_and_equipment_files_keep_line_numbers(spark, scratch):
    _write(os.path.join(scratch, "map", "relation-1.csv"), "equipment_id,sensor_id\n1,11\n\n2,x\n")
    _write(os.path.join(scratch, "eq", "equipments-00.jsonl"),
           '{"equipment_id": 1, "name": "A", "group_name": "G"}\n{"equipment_id": "2"}\n')
    m = read_map_files(spark, os.path.join(scratch, "map", "*.csv"))
    assert sorted((r["line_no"], r["line"]) for r in m.collect()) == [
        (1, "equipment_id,sensor_id"), (2, "1,11"), (3, ""), (4, "2,x")]
    assert sorted(tuple(r) for r in silver_sensor_relation(m).where(F.col("sensor_id").isNotNull()).collect()) == [
        (1, 11)]
    e = read_equipment_files(spark, os.path.join(scratch, "eq", "*.jsonl"))
    got = {r["line_no"]: (r["equipment_id"], r["name"]) for r in parse_equipment_lines(e, ("line_no",)).collect()}
    assert got == {1: (1, "A"), 2: (None, None)}


def test_registered_tables_read_by_name(spark, scratch):
    wh = os.path.join(scratch, "wh")
    refresh.full_refresh(spark, scale_dir("sf0.001"), wh)
    names = refresh.register_warehouse(spark, wh, prefix="case_")
    assert "case_gold.fact_sensor_log" in names
    fact = read_registered(spark, "case_gold.fact_sensor_log")
    assert normalized(fact.select(*[f.name for f in schemas.GOLD_FACT_SENSOR_LOG.fields]).collect()) == normalized(
        Layers(spark, scale_dir("sf0.001")).fact.collect())
    assert read_registered(spark, "case_gold.dm_assets").count() == Layers(spark, scale_dir("sf0.001")).dim.count()
