"""Redelivery and repeated-line reports on small made-up deliveries, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from plantwatch import schemas
from plantwatch.plans import quality
from plantwatch.plans.quality import first_deliveries, redeliveries, repeated_lines

BASE = "raw/equipment-failure-sensors"


def _rows():
    t1, t2, t3 = dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 5, 1), dt.datetime(2024, 3, 6, 1)
    a = f"{BASE}/2024-03-01/site000-gw00.log"
    a_again = f"{BASE}/redelivered/2024-03-01/site000-gw00.log"
    b = f"{BASE}/2024-03-02/site000-gw01.log"
    b_again = f"{BASE}/redelivered/2024-03-02/site000-gw01.log"
    rows = [(a, t1, "x"), (a, t1, "x"), (a, t1, "y"), (a_again, t2, "x"), (a_again, t2, "y"), (a_again, t2, "x"),
            (b, t1, "p"), (b_again, t3, "p"), (b_again, t3, "q"), (b, t1, "")]
    return rows, a, b


def test_first_delivery_kept_whole(spark):
    rows, a, b = _rows()
    df = spark.createDataFrame(rows, schemas.SENSOR_LOG_LINES)
    got = sorted(tuple(r) for r in first_deliveries(df).collect())
    assert got == sorted(r for r in rows if r[0] in (a, b))


def test_redelivered_files_compare_line_multisets(spark):
    rows, a, b = _rows()
    df = spark.createDataFrame(rows, schemas.SENSOR_LOG_LINES)
    got = {r["logical_path"]: (r["deliveries"], r["same_content"]) for r in redeliveries(df).collect()}
    assert got == {a: (2, True), b: (2, False)}


def test_repeated_lines_count_exact_copies(spark):
    rows, _, _ = _rows()
    df = spark.createDataFrame(rows, schemas.SENSOR_LOG_LINES)
    got = sorted((r["file_path"], r["line"], r["copies"]) for r in repeated_lines(df).collect())
    counts = Counter((p, line) for p, _, line in rows if line != "")
    assert got == sorted((p, line, n) for (p, line), n in counts.items() if n >= 2)


def _deliveries(spark):
    """Lines made up for the test: file b came twice with the same lines, file c with others."""
    lines = {"x/a": "ppq", "x/b": "pqq", "redelivered/x/b": "qpq", "x/c": "pq", "redelivered/x/c": "pqq"}
    return spark.createDataFrame([(path, dt.datetime(2024, 3, 1, k), line) for k, (path, text) in enumerate(lines.items()) for line in text],
                                 "file_path string, file_modified timestamp_ntz, line string")


def test_redelivered_lines_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 4)
    lines = _deliveries(spark)
    assert quality.dealt_lines(lines, "line").rdd.getNumPartitions() == 4
    assert sorted((r["logical_path"], r["deliveries"], r["same_content"]) for r in quality.redeliveries(lines).collect()) == [("x/b", 2, True), ("x/c", 2, False)]


def test_repeated_lines_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 4)
    got = quality.repeated_lines(_deliveries(spark))
    assert sorted(tuple(r) for r in got.collect())[0] == ("redelivered/x/b", "q", 2)
    assert "repartition_by_num" in got._jdf.queryExecution().executedPlan().toString().lower()
