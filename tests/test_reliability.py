"""Failure and recovery analyses against sequential scans over small random logs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest

from plantwatch.plans import reliability

READINGS = "sensor_id long, log_type string, temperature double, vibration double, log_datetime timestamp_ntz"
START = dt.datetime(2024, 3, 1, 22)
NIGHT = dt.time(0)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    out = []
    for sensor in (1, 2, 3, 4, 5, None):
        for _ in range(r.choice([3, 60, 150])):
            t = START + dt.timedelta(minutes=r.randrange(r.choice([300, 6000])), seconds=r.choice([0, 30]))
            level = r.choice(["ERROR", "ERROR", "INFO", "error", None] if r.random() < 0.7 else ["INFO"])
            out.append((sensor, level, r.choice([None, float("inf"), float("nan"), 20.5, 21.0]), float(r.randrange(9)), r.choice([t, t, t, None])))
    day = dt.timedelta(days=1)
    # a failure over several midnights, one right before midnight, times at midnight, and repeated rows
    out += [(6, level, 1.0, 1.0, START + day * k) for k, level in enumerate(["INFO", "ERROR", "ERROR", "ERROR", "INFO", "ERROR"])]
    out += [(7, "ERROR", 1.0, 1.0, dt.datetime(2024, 3, 2, 23, 59, 59)), (7, "INFO", 2.0, 2.0, dt.datetime(2024, 3, 3)), (7, "INFO", 3.0, 2.0, dt.datetime(2024, 3, 2, 22, 59, 59)),
            (7, "INFO", 4.0, 2.0, dt.datetime(2024, 3, 2, 22, 59, 58)), (8, "ERROR", None, None, START)]
    return out + out[:40]


@pytest.fixture(scope="module")
def bridge():
    return [(1, 1), (1, 2), (1, 3), (1, 3), (2, 3), (2, 4), (2, 5), (3, 6), (3, 7), (4, 8), (4, None), (None, 1), (5, 99)]


@pytest.fixture(scope="module")
def frames(spark, rows, bridge):
    return spark.createDataFrame(rows, READINGS).repartition(3), spark.createDataFrame(bridge, "equipment_id long, sensor_id long")


def times(rows) -> dict[int, list[tuple[dt.datetime, bool]]]:
    """Each sensor's distinct times with whether it failed then."""
    seen: dict = defaultdict(dict)
    for sensor, level, _, _, t in rows:
        if sensor is not None and t is not None and t.time() != NIGHT:
            seen[sensor][t] = seen[sensor].get(t, False) or level == "ERROR"
    return {s: sorted(x.items()) for s, x in seen.items()}


def near(got, want):
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=str), sorted(want, key=str)):
        assert len(a) == len(b) and all(x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


def test_readings_in_the_hour_before_a_failure(rows, frames):
    def mean(values):
        values = [v for v in values if v is not None and math.isfinite(v)]
        return sum(values) / len(values) if values else None

    used = [r for r in rows if r[0] is not None and r[4] is not None and r[4].time() != NIGHT]
    want = []
    for sensor in {r[0] for r in used}:
        failing = [r[4] for r in used if r[0] == sensor and r[1] == "ERROR"]
        kinds: dict[bool, list] = {True: [], False: []}
        for r in used:
            if r[0] == sensor and r[1] != "ERROR":
                kinds[any(dt.timedelta(0) < f - r[4] <= dt.timedelta(hours=1) for f in failing)].append(r)
        if kinds[True] and kinds[False]:
            want.append((sensor, len(kinds[True]), len(kinds[False]), *(mean([r[c] for r in kinds[k]]) for c in (2, 3) for k in (True, False))))
    assert any(w[0] == 7 for w in want)
    near([tuple(r) for r in reliability.compare_early_readings(frames[0]).collect()], want)


def test_sensors_failing_together(rows, bridge, frames):
    windows, failing = defaultdict(set), defaultdict(set)
    for asset, sensor in set(bridge):
        for t, failed in times(rows).get(sensor, []) if asset is not None else []:
            w = int((t - dt.datetime(1970, 1, 1)).total_seconds() // 600)
            windows[asset].add(w)
            if failed:
                failing[asset, sensor].add(w)
    want = []
    for (asset, a), x in failing.items():
        for (other, b), y in failing.items():
            if asset == other and a < b and len(x & y) * len(windows[asset]) > len(x) * len(y):
                want.append((asset, a, b, len(x), len(y), len(x & y), len(x & y) * len(windows[asset]) / (len(x) * len(y))))
    assert want
    near([tuple(r) for r in reliability.common_failures(*frames).collect()], want)


def test_outages_until_a_sensor_works_again(rows, bridge, frames):
    closed, opened, span = defaultdict(list), defaultdict(list), defaultdict(float)
    for asset, sensor in set(bridge):
        line = times(rows).get(sensor, [])
        if asset is None or not line:
            continue
        span[asset] += (line[-1][0] - line[0][0]).total_seconds() / 3600
        start = None
        for t, failed in line:
            if failed and start is None:
                start = t
            elif not failed and start is not None:
                closed[asset].append((t - start).total_seconds() / 3600)
                start = None
        if start is not None:
            opened[asset].append((line[-1][0] - start).total_seconds() / 3600)
    want = [(a, len(closed[a]), len(opened[a]), sum(closed[a]) / len(closed[a]) if closed[a] else None, max(closed[a], default=None),
             1 - (sum(closed[a]) + sum(opened[a])) / span[a] if span[a] else None) for a in span]
    near([tuple(r) for r in reliability.recovery_times(*frames).collect()], want)


def test_share_without_a_new_failure(spark, rows, bridge, frames):
    groups = {1: "A", 2: "A", 3: None}
    lengths = defaultdict(list)
    for asset, sensor in set(bridge):
        line = times(rows).get(sensor, [])
        failing = [t for t, failed in line if failed]
        ends = [(t, True) for t in failing[1:]] + [(line[-1][0], False)] if line else []
        for t, (end, failed) in zip(failing if asset is not None else [], ends):
            if end > t:
                lengths[groups.get(asset)].append((math.ceil((end - t).total_seconds() / 3600), failed))
    want = []
    for group, found in lengths.items():
        share = 1.0
        for hours in sorted({h for h, failed in found if failed}):
            at_risk, failed = sum(h >= hours for h, _ in found), sum(h == hours and f for h, f in found)
            share *= 1 - failed / at_risk
            want.append((group, hours, at_risk, failed, share))
    current = spark.createDataFrame(list(groups.items()), "equipment_id long, group_name string")
    near([tuple(r) for r in reliability.failure_free_curve(*frames, current).collect()], want)


def test_no_window_looks_ahead_with_a_shrinking_frame(frames):
    """Such a frame is summed up anew for every row, so its time grows with the square of a sensor's readings."""
    readings, relation = frames
    plan = reliability.recovery_times(readings, relation)._jdf.queryExecution().analyzed().toString().lower()
    assert "rowframe" in plan and not re.search(r"rowframe, (?!unboundedpreceding)[^,]*, unboundedfollowing", plan)


def test_early_readings_are_parsed_once(frames):
    """Counting failures by hour and comparing readings both read the stored rows."""
    files = reliability.compare_early_readings(frames[0]).inputFiles()
    assert files and all("/rows-" in f for f in files)
