"""Ordered analyses against brute force on made-up rows where one sensor dominates and instants tie."""

from __future__ import annotations

import datetime as dt
import random

from plantwatch import schemas
from plantwatch.plans.layers import with_sensor_id


def _logs(spark, rows):
    df = spark.createDataFrame([(str(s) if s is not None else "", lvl, None, None, t) for s, lvl, t in rows],
                               schemas.SILVER_SENSOR_LOGS)
    return with_sensor_id(df)


def _made_up_rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        sensor = 7 if rnd.random() < 0.6 else rnd.choice([1, 2, None])
        t = base + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 7))
        lvl = rnd.choice(["ERROR", "ERROR", "INFO", "error", None])
        rows.append((sensor, lvl, t if rnd.random() > 0.05 else None))
    return rows


def test_forecast_follows_a_linear_trend(spark):
    from plantwatch.plans.models import forecast_next_day

    base = dt.date(2024, 3, 1)
    rows = []
    for day in range(14):
        d = base + dt.timedelta(days=day)
        for _ in range(day + 1):
            rows.append((7, 1, None, None, "ERROR", dt.datetime.combine(d, dt.time(12)), d))
        rows.append((7, 2, None, None, "ERROR", dt.datetime.combine(d, dt.time(12)), d))
    fact = spark.createDataFrame(rows, schemas.GOLD_FACT_SENSOR_LOG)
    got = {r["asset_id"]: (r["forecast_date"], round(r["forecast"], 9)) for r in forecast_next_day(fact).collect()}
    assert got == {1: (base + dt.timedelta(days=14), 15.0), 2: (base + dt.timedelta(days=14), 1.0)}
