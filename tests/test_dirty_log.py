"""End to end on a hand-written dirty log, with ANSI off and in a daylight-saving time zone.

The lines, bridge and equipment are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plantwatch import schemas
from plantwatch.plans.layers import gold_dim_assets, gold_fact_sensor_log, silver_equipment, silver_sensor_logs
from plantwatch.plans.layers import silver_sensor_relation

T = "\t"
LINES = [
    f"[2024-03-05 07:08:09]{T}ERROR{T}sensor[11]:{T}(temperature{T}20.5, vibration{T}-3.25)",
    f"[2024-03-5 7:8:9]{T}ERROR{T}sensor[11]:{T}(temperature{T}err, vibration{T}1.0)",
    f"[2024/03/5]{T}ERROR{T}sensor[12]:{T}(temperature{T}1.0, vibration{T}err)",
    f"[2024/03/15]{T}WARNING{T}sensor[12]:{T}(temperature{T}err, vibration{T}err)",
    f"[2024/3/5]{T}ERROR{T}sensor[12]:{T}(temperature{T}1, vibration{T}2)",
    f"[2024/03/05 10:00:00]{T}ERROR{T}sensor[13]:{T}(temperature{T}1, vibration{T}2)",
    f"[2024-02-30 1:1:1]{T}ERROR{T}sensor[021]:{T}(temperature{T}0.5005, vibration{T}10000000)",
    f"[2024-03-10 2:30:0]{T}ERROR{T}sensor[31]:{T}(temperature{T}ERR, vibration{T} 1.5 )",
    f"[2024-03-05 1:1:1]{T}error{T}sensor[11]:{T}(temperature{T}1, vibration{T}2)",
    f"[2024-03-05 1:1:1]{T}ERROR{T}sensor[x]:{T}(temperature{T}1, vibration{T}2)",
    f"[2024-03-05 1:1:1]{T}ERROR{T}sensor[99]:{T}(temperature{T}1, vibration{T}2)",
    f"[2024-03-05 1:1:1]{T}ERROR{T}sensor[41]:{T}(temperature{T}7",
    f"[2024-03-05 1:1:1]{T}ERROR{T}sensor[51]:{T}(temperature{T}1, vibration{T}2)",
    "garbage",
]
BRIDGE = ["equipment_id,sensor_id", "1,11", "1,12", "1,13", "2,21", "2,31", "3,31", "3,41", "9,51"]
EQUIPMENT = [
    '{"equipment_id": 1, "name": "A1", "group_name": "G1"}',
    '{"equipment_id": 2, "name": "A2", "group_name": "G2"}',
    '{"equipment_id": 3, "name": "A3", "group_name": "G2"}',
    '{"equipment_id": 4, "name": "A4", "group_name": "G1"}',
]


@pytest.fixture(params=[("false", "America/New_York"), ("true", "UTC")])
def star(spark, request):
    ansi, zone = request.param
    old = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    lines = spark.createDataFrame([("f", dt.datetime(2024, 4, 1), x) for x in LINES], schemas.SENSOR_LOG_LINES)
    bridge = spark.createDataFrame([("b", i + 1, x) for i, x in enumerate(BRIDGE)], schemas.SENSOR_MAP_LINES)
    equipment = spark.createDataFrame([("e", i + 1, x) for i, x in enumerate(EQUIPMENT)], schemas.EQUIPMENT_LINES)
    logs = silver_sensor_logs(lines)
    fact = gold_fact_sensor_log(logs, silver_sensor_relation(bridge))
    dim = gold_dim_assets(silver_equipment(equipment))
    yield logs, fact, dim
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def test_row_counts(star):
    logs, fact, _ = star
    assert logs.count() == 14 and fact.count() == 12


def test_gold_values(star):
    _, fact, _ = star
    rows = {(r["sensor_id"], r["asset_id"], r["log_type"]): r for r in fact.collect()}
    r = rows[(21, 2, "ERROR")]
    assert str(r["temperature"]) == "0.501" and r["vibration"] is None and r["log_datetime"] is None
    dst = rows[(31, 2, "ERROR")]
    assert dst["log_datetime"] == dt.datetime(2024, 3, 10, 2, 30) and str(dst["vibration"]) == "1.500"
