"""Line parsing rules on hand-written lines covering the dirty cases.

All lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantwatch.plans.layers import (
    parse_equipment_lines,
    silver_sensor_logs,
    silver_sensor_relation,
    with_sensor_id,
)

T = "\t"


def ts(*a):
    return dt.datetime(*a)


LOG_CASES = [
    # line, sensor_code, log_type, temperature, vibration, log_datetime
    (f"[2024-03-05 07:08:09]{T}ERROR{T}sensor[11]:{T}(temperature{T}20.5, vibration{T}-3.25)",
     "11", "ERROR", 20.5, -3.25, ts(2024, 3, 5, 7, 8, 9)),
    (f"[2024-03-5 7:8:9]{T}ERROR{T}sensor[11]:{T}(temperature{T}err, vibration{T}1.0)",
     "11", "ERROR", None, 1.0, ts(2024, 3, 5, 7, 8, 9)),
    (f"[2024/03/5]{T}ERROR{T}sensor[12]:{T}(temperature{T}1.0, vibration{T}err)",
     "12", "ERROR", 1.0, None, ts(2024, 3, 5)),
    (f"[2024/3/5]{T}ERROR{T}sensor[12]:{T}(temperature{T}1, vibration{T}2)", "12", "ERROR", 1.0, 2.0, None),
    (f"[2024/03/05 10:00:00]{T}ERROR{T}sensor[13]:{T}(temperature{T}1, vibration{T}2)",
     "13", "ERROR", 1.0, 2.0, None),
    (f"[2024-02-30 1:1:1]{T}ERROR{T}sensor[021]:{T}(temperature{T}0.5005, vibration{T}10000000)",
     "021", "ERROR", 0.5005, 10000000.0, None),
    (f"[2024-03-10 2:30:0]{T}ERROR{T}sensor[31]:{T}(temperature{T}ERR, vibration{T} 1.5 )",
     "31", "ERROR", None, 1.5, ts(2024, 3, 10, 2, 30)),
    (f"[2024-03-05 1:1:1]{T}error{T}sensor[x]:{T}(temperature{T}1, vibration{T}2)",
     "", "error", 1.0, 2.0, ts(2024, 3, 5, 1, 1, 1)),
    (f"[2024-03-05 1:1:1]{T}ERROR{T}sensor[41]:{T}(temperature{T}7", "41", "ERROR", 7.0, None,
     ts(2024, 3, 5, 1, 1, 1)),
    (f"[2024-03-05 1:1:1]{T}ERROR {T}SENSOR[12]:{T}(temperature{T}1, vibration{T}2){T}retry=2",
     "", "ERROR ", 1.0, 2.0, ts(2024, 3, 5, 1, 1, 1)),
    (f"[2024-03-24T11:04:59Z]{T}INFO{T}sensor[0042]:{T}(temperature{T}1e3, vibration{T}1d)",
     "0042", "INFO", 1000.0, None, None),
    (f"[]{T}{T}sensor[5]{T}(temperature{T}\"1\", vibration{T}2)", "", None, None, 2.0, None),
    ("garbage", None, None, None, None, None),
    ("# comment rule ---", None, None, None, None, None),
    (f"{T}{T}{T}", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(
        [("f", dt.datetime(2024, 4, 1), c[0]) for c in LOG_CASES] + [("f", dt.datetime(2024, 4, 1), "")],
        "file_path string, file_modified timestamp_ntz, line string")
    return silver_sensor_logs(lines).collect()


def test_one_row_per_non_empty_line(parsed):
    assert len(parsed) == len(LOG_CASES)


@pytest.mark.parametrize("i", range(len(LOG_CASES)))
def test_log_line_fields(parsed, i):
    line, code, level, temp, vib, when = LOG_CASES[i]
    got = {r["sensor_code"]: r for r in parsed}
    row = [r for r in parsed if (r["sensor_code"], r["log_type"], r["temperature"], r["vibration"],
                                 r["log_datetime"]) == (code, level, temp, vib, when)]
    assert row, f"no parsed row matches {line!r}; parsed codes {sorted(map(str, got))}"


def test_sensor_id_reads_digits_only(spark):
    df = spark.createDataFrame([("0042",), ("",), (None,), ("99999999999999999999",)], "sensor_code string")
    got = [r["sensor_id"] for r in with_sensor_id(df).collect()]
    assert got == [42, None, None, None]


def test_gold_decimal_rounding_and_overflow(spark):
    from plantwatch.functions.cleaning import to_gold_reading

    df = spark.createDataFrame([(0.5005,), (-0.0005,), (9999999.9994,), (10000000.0,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(to_gold_reading("v")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["0.501", "-0.001", "9999999.999", None, None]


def test_relation_fields_by_position(spark):
    rows = [("a.csv", 1, "equipment_id,sensor_id"), ("a.csv", 2, "1,11"), ("a.csv", 3, "03,0012"),
            ("a.csv", 4, "2, 13"), ("a.csv", 5, "n/a,14"), ("a.csv", 6, ""), ("a.csv", 7, "4,15,spare"),
            ("a.csv", 8, "5"), ("a.csv", 9, "12.0,16"), ("a.csv", 10, "1,11"), ("b.csv", 1, "sensor_id,equipment_id"),
            ("b.csv", 2, "-7,+8")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    def key(t):
        return tuple(x if x is not None else -10**9 for x in t)

    got = sorted((tuple(r) for r in silver_sensor_relation(df).collect()), key=key)
    want = sorted([(1, 11), (3, 12), (2, None), (None, 14), (4, 15), (5, None), (None, 16), (1, 11), (-7, 8)],
                  key=key)
    assert got == want


def test_equipment_json_typing(spark):
    rows = [
        ("e", 1, '{"equipment_id": 12, "name": " Ünterwerk ", "group_name": "g1"}'),
        ("e", 2, '{"equipment_id": "12", "name": 5, "group_name": null}'),
        ("e", 3, '{"equipment_id": 12.0, "name": "x", "site": "p-1"}'),
        ("e", 4, '{"equipment_id": 1, "name": "cut'),
        ("e", 5, '{"group_name": "\\u00c9G", "equipment_id": 3}'),
        ("e", 6, ""),
        ("e", 7, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {r["line_no"]: (r["equipment_id"], r["name"], r["group_name"])
           for r in parse_equipment_lines(df, keep=("line_no",)).collect()}
    assert got == {1: (12, " Ünterwerk ", "g1"), 2: (None, None, None), 3: (None, "x", None),
                   4: (None, None, None), 5: (3, None, "ÉG"), 7: (None, None, None)}


def test_parse_is_time_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("f", dt.datetime(2024, 4, 1),
                                     f"[2024-03-10 2:30:0]{T}ERROR{T}sensor[1]:{T}(temperature{T}1, vibration{T}2)")],
                                   "file_path string, file_modified timestamp_ntz, line string")
        got = silver_sensor_logs(df).select(F.col("log_datetime").cast("string")).first()[0]
        assert got == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
