"""Cross-query invariants, approximate answers within their bounds, learned views, and physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plantwatch.plans import approx, models, quality
from plantwatch.plans.layers import Layers
from tests.conftest import scale_dir

RAW = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_laws(spark):
    r = quality.silver_gold_reconciliation(spark, scale_dir("odd")).first()
    assert r["raw_lines"] == r["empty_lines"] + r["silver_rows"]
    assert r["silver_rows"] == r["no_sensor"] + r["unmapped"] + r["mapped"]
    assert r["fact_rows"] == r["mapped"] + r["fanout_extra"]
    assert r["fact_rows"] == Layers(spark, scale_dir("odd")).fact.count()


def test_silver_keeps_every_non_empty_line(spark):
    lay = Layers(spark, scale_dir("odd"))
    assert lay.logs.count() == lay.log_lines.where(F.col("line") != "").count()


def test_percentiles_within_rank_tolerance(spark):
    lay = Layers(spark, scale_dir(RAW))
    got = {r["asset_id"]: r for r in approx.reading_percentiles(lay.fact).collect()}
    values = {}
    for r in lay.fact.where(F.col("asset_id").isNotNull() & F.col("temperature").isNotNull()).select(
            "asset_id", "temperature").collect():
        values.setdefault(r[0], []).append(r[1])
    for asset, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "temp_p50"), (0.95, "temp_p95"), (0.99, "temp_p99")):
            v = got[asset][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_sensors_within_five_percent(spark):
    lay = Layers(spark, scale_dir(RAW))
    got = {r[0]: r[1] for r in approx.distinct_sensors_per_day(lay.logs_with_id).collect()}
    exact = (lay.logs_with_id.where(F.col("log_datetime").isNotNull() & (F.col("sensor_code") != ""))
             .groupBy(F.to_date("log_datetime")).agg(F.count_distinct("sensor_id")).collect())
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_are_complete_and_exact(spark):
    lay = Layers(spark, scale_dir(RAW))
    got = {r[0]: r[1] for r in approx.heavy_failing_sensors(lay.fact).collect()}
    f = lay.fact.where(F.col("log_type") == "ERROR")
    total = f.count()
    exact = {r[0]: r[1] for r in f.groupBy("sensor_id").count().collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[s] >= 0.009 * total and abs(exact[s] - c) <= 0.001 * total for s, c in got.items())


def test_sample_interval_covers_most_groups(spark):
    lay = Layers(spark, scale_dir("sf0.1"))
    exact = {r[0]: r[1] for r in lay.fact.where(F.col("log_type") == "ERROR").join(
        lay.dim.where(F.col("asset_id").isNotNull()), "asset_id").groupBy("group_name").count().collect()}
    covered = total = 0
    for seed in range(5):
        for r in approx.sampled_group_failures(lay.fact, lay.dim, 0.01, seed=seed).collect():
            total += 1
            covered += r["low"] <= exact[r["group_name"]] <= r["high"]
    assert total and covered / total >= 0.8


def test_classifier_beats_chance_on_held_out_days(spark):
    res = models.train_failure_classifier(Layers(spark, scale_dir(RAW)).logs_with_id)
    rows = res.collect()
    assert len(rows) == models.HOLDOUT_DAYS
    assert rows[0]["holdout_auc"] > 0.5


def test_clusters_cover_every_finite_reading(spark):
    lay = Layers(spark, scale_dir(RAW))
    clusters = models.cluster_readings(lay.logs).collect()
    n = lay.logs.where(F.col("temperature").isNotNull() & F.col("vibration").isNotNull()).count()
    assert len(clusters) == models.REGIMES and sum(r["readings"] for r in clusters) == n
