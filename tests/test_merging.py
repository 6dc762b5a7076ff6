"""Merging deliveries into stored tables gives the same tables as building them from everything at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from plantwatch.plans import  quality
from plantwatch.plans.layers import silver_sensor_relation

LOGS = "file_path string, file_modified timestamp_ntz, line string"
EQUIPMENT = "file_path string, line_no long, line string"
LANDED = dt.datetime(2024, 3, 2)


def line(day: int, sensor: int, level: str = "ERROR", hour: int = 8) -> str:
    return f"[2024-03-{day} {hour}:0:0]\t{level}\tsensor[{sensor}]:\t(temperature\t{day}.5, vibration\t{sensor})"


def log(name: str, lines: list[str], days: int = 0) -> list[tuple]:
    return [(f"raw/{name}", LANDED + dt.timedelta(days=days), x) for x in lines]


def records(name: str, *values: tuple) -> list[tuple]:
    return [(f"raw/equipments/{name}.jsonl", k, '{"equipment_id": %d, "name": "%s", "group_name": "%s"}' % v if len(v) == 3 else v[0])
            for k, v in enumerate(values, 1)]


@pytest.fixture()
def relation(spark):
    pairs = [("m", 1, "equipment_id,sensor_id"), ("m", 2, "1,1"), ("m", 3, "2,1"), ("m", 4, "2,2"), ("m", 5, "2,2"), ("m", 6, "3,3")]
    return silver_sensor_relation(spark.createDataFrame(pairs, EQUIPMENT))


def data_files(root: str) -> dict[str, float]:
    found = [os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")]
    return {f: os.path.getmtime(f) for f in found}


def test_unusual_files_by_hand(spark):
    def share(name: str, failures: int, lines: int) -> list[tuple]:
        return log(name, [line(1, 1)] * failures + [line(1, 1, "INFO")] * (lines - failures))

    rows = (share("1/g", 10, 100) + share("2/g", 20, 100) + share("3/g", 30, 100) + share("4/g", 90, 100) + share("1/quiet", 0, 9)
            + share("2/quiet", 0, 9) + share("3/quiet", 1, 9) + log("4/quiet", ["", ""]) + share("1/all", 5, 5) + share("odd", 1, 4))
    got = {r["file_path"]: r for r in quality.unusual_files(spark.createDataFrame(rows, LOGS)).collect()}
    assert set(got) == {"raw/1/g", "raw/4/g", "raw/3/quiet"}
    g = got["raw/4/g"]
    assert (g["gateway"], g["lines"], g["failures"], g["usual_share"]) == ("g", 100, 90, 0.25)
    assert g["z"] == pytest.approx(0.65 / (0.25 * 0.75 / 100) ** 0.5)
    assert got["raw/3/quiet"]["z"] is None
