"""Time-ordered operators that split hot keys by time.

Per-key ordered logic (previous event, running counts, sessions) is usually a
window ``PARTITION BY key ORDER BY time``, which sends all rows of a key to a
single task.  When one sensor or asset writes a large share of all lines, that
task holds a large share of the data.  The operators here split each key by a
time bucket, work inside ``(key, bucket)`` and then stitch buckets together
with a small per-key table whose size is bounded by the time span, not by the
data volume:

* :func:`previous_distinct` -- previous distinct instant of a key;
* :func:`running_count` -- running sum in time order;
* :func:`gap_sessions` -- sessions split by a quiet gap.

All times are zone-less (``TIMESTAMP_NTZ``); arithmetic uses
``timestamp_diff`` so it never depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), F.col(ts) if isinstance(ts, str) else ts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3_600_000_000.0)


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as an ordinary key value; keeps the left's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_j_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_j_{c}"))
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_j_{c}" for c in cols])


def previous_distinct(instants: DataFrame, keys: Sequence[str], t: str, out: str = "prev") -> DataFrame:
    """Adds the previous distinct ``t`` of the same key (NULL for the first).

    ``instants`` must hold one row per ``(keys, t)``.  The lag runs inside
    ``(key, day)`` partitions -- at most 86,400 instants each at second
    resolution -- and the first instant of a day takes the last instant of
    the key's previous non-empty day from a per-``(key, day)`` summary.
    """
    keys = list(keys)
    day = F.to_date(t)
    local = instants.withColumn("_day", day).withColumn(
        out, F.lag(t).over(Window.partitionBy(*keys, "_day").orderBy(t)))
    last_of_day = local.groupBy(*keys, "_day").agg(F.max(t).alias("_last"))
    carry = last_of_day.select(
        *keys, "_day", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")).alias("_carry"))
    joined = _join_on(local, carry, keys + ["_day"])
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_day", "_carry")


def running_count(df: DataFrame, keys: Sequence[str], t: str, value: str, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Adds the running sum of ``value`` per key in ``t`` order (one row per ``(keys, t)``).

    With ``inclusive=False`` the row's own value is left out.  Computed per
    ``(key, day)`` plus an offset from the key's earlier days.
    """
    keys = list(keys)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, "_day").orderBy(t).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("_day", F.to_date(t)).withColumn(
        "_local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = local.groupBy(*keys, "_day").agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_day", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    joined = _join_on(local, offsets, keys + ["_day"])
    return joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop("_day", "_local", "_off")


def gap_sessions(events: DataFrame, keys: Sequence[str], t: str, gap_seconds: int,
                 weight: str | None = None) -> DataFrame:
    """Sessions of each key: a new session starts where the gap to the previous event is >= the gap.

    Returns ``keys, session_start, session_last, events``.  Events are first
    reduced to one fragment per ``(key, gap-wide bucket)``: any two events in a
    bucket narrower than the gap belong to the same session, so this is a
    plain combinable aggregate whatever the key's volume.  Fragments per key
    are bounded by ``span / gap``, and only they are ordered per key.
    ``weight`` optionally names a count column to sum instead of counting rows.
    """
    keys = list(keys)
    bucket = F.floor(epoch_seconds(t) / F.lit(gap_seconds))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    frags = events.groupBy(*keys, bucket.alias("_b")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), n.alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = frags.withColumn(
        "_new", F.when(prev_last.isNull(), 1)
        .when(F.timestamp_diff("SECOND", prev_last, F.col("_first")) >= gap_seconds, 1).otherwise(0))
    sid = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sid.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_last"),
        F.sum("_n").cast("long").alias("events")).drop("_sid")
