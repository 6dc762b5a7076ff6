"""Skew-safe operators against brute-force versions on small made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from plantwatch.operators.ranking import global_positions, rank_within
from plantwatch.operators.sequence import gap_sessions, previous_distinct, running_count


def _rank(values, v):
    return 1 + sum(1 for x in values if x > v)


def test_rank_within_matches_sql_rank(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, 0, 1, 1, 2, 5, 5])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted((r["k"] if r["k"] is not None else -1, r["v"] if r["v"] is not None else -1, r["rnk"])
                 for r in rank_within(df, ["k"], "v").collect())
    want = []
    for k, v in rows:
        same = [x for kk, x in rows if kk == k]
        nonnull = [x for x in same if x is not None]
        rank = _rank(nonnull, v) if v is not None else len(nonnull) + 1
        want.append((k if k is not None else -1, v if v is not None else -1, rank))
    assert got == sorted(want)


def test_rank_within_cut_keeps_ties(spark):
    df = spark.createDataFrame([(1, 9), (1, 9), (1, 8), (1, 7), (2, 1)], "k long, v long")
    got = sorted(tuple(r) for r in rank_within(df, ["k"], "v", max_rank=2).collect())
    assert got == [(1, 9, 1), (1, 9, 1), (2, 1, 1)]


def test_global_positions_and_running_sum(spark):
    rows = [(i % 7, i, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, w long").repartition(5)
    got = global_positions(df, ["a", "b"], running_sum="w").orderBy("position").collect()
    ordered = sorted(rows)
    assert [r["position"] for r in got] == list(range(1, 501))
    run = 0
    for r, (a, b, w) in zip(got, ordered):
        run += w
        assert (r["a"], r["b"], r["running_sum"]) == (a, b, run)


def _times(rnd, n):
    base = dt.datetime(2024, 3, 1)
    return [base + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 300)) for _ in range(n)]


def test_previous_distinct_crosses_days(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([1, 2, None]), t) for t in _times(rnd, 400)]
    inst = spark.createDataFrame(rows, "k long, t timestamp_ntz").distinct()
    got = {(r["k"], r["t"]): r["prev"] for r in previous_distinct(inst, ["k"], "t").collect()}
    for (k, t), prev in got.items():
        earlier = [tt for (kk, tt) in set(rows) if kk == k and tt < t]
        assert prev == (max(earlier) if earlier else None)


def test_running_count_exclusive(spark):
    rnd = random.Random(3)
    rows = sorted({(rnd.choice([1, 2]), t): rnd.choice([0, 1]) for t in _times(rnd, 300)}.items())
    df = spark.createDataFrame([(k, t, v) for (k, t), v in rows], "k long, t timestamp_ntz, v long")
    got = {(r["k"], r["t"]): r["run"] for r in running_count(df, ["k"], "t", "v", "run", inclusive=False).collect()}
    for (k, t), _v in rows:
        assert got[(k, t)] == sum(v for (kk, tt), v in rows if kk == k and tt < t)


def test_gap_sessions_match_sequential_scan(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([1, 2, None]), t) for t in _times(rnd, 500)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz")
    got = sorted((r["k"] if r["k"] is not None else -1, r["session_start"], r["session_last"], r["events"])
                 for r in gap_sessions(df, ["k"], "t", 1800).collect())
    want = []
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        start = last = ts[0]
        n = 0
        for t in ts:
            if (t - last).total_seconds() >= 1800:
                want.append((k if k is not None else -1, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((k if k is not None else -1, start, last, n))
    assert got == sorted(want)


def test_operators_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), 1)], "k long, t timestamp_ntz, v long")
    for out in (rank_within(df, ["k"], "v"), gap_sessions(df, ["k"], "t", 60),
                running_count(df, ["k"], "t", "v", "run")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
