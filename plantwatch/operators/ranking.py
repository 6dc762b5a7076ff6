"""Ranking operators that never gather a whole group into one task.

A plain ``rank() OVER (PARTITION BY k ORDER BY v)`` sends every row of a key
to one task; when one key holds a large share of the rows that task becomes
the job's straggler.  :func:`rank_within` computes the same SQL ``RANK``
from a histogram instead: rows are first counted per ``(k, v)`` (a
combinable aggregate), the window runs over the histogram -- at most one row
per distinct value per key -- and the ranks are joined back.

:func:`global_positions` numbers rows in a total order without the
single-partition window Spark would otherwise use: range-partitioned sort,
per-partition numbering, then per-partition offsets (one row per partition,
broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.session import checkpoint_root


def rank_within(df: DataFrame, partition_cols: Sequence[str], value_col: str,
                descending: bool = True, out: str = "rnk", max_rank: int | None = None) -> DataFrame:
    """Adds SQL ``RANK`` of ``value_col`` within ``partition_cols`` (ties share, gaps follow).

    With ``max_rank`` only rows ranked at most ``max_rank`` are kept; the cut
    is applied to the histogram before the ranks are joined back, so rows
    that cannot qualify are never joined.  NULL values order last.
    """
    parts = list(partition_cols)
    hist = df.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("_rank_n"))
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    before = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        *parts, value_col,
        (F.coalesce(F.sum("_rank_n").over(before), F.lit(0)) + 1).cast("long").alias(out))
    if max_rank is not None:
        ranked = ranked.where(F.col(out) <= max_rank)
    cols = parts + [value_col]
    renamed = ranked.select(*[F.col(c).alias(f"_rk_{i}") for i, c in enumerate(cols)], out)
    cond = F.lit(True)
    for i, c in enumerate(cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rk_{i}"))
    joined = df.join(renamed, cond, "inner")
    return joined.select(*df.columns, out)


def global_positions(df: DataFrame, order_cols: Sequence[Column | str], out: str = "position",
                     running_sum: str | None = None, sum_out: str = "running_sum") -> DataFrame:
    """Adds the 1-based position of every row in the total order ``order_cols``.

    With ``running_sum`` it also adds ``sum_out``, the sum of that column over
    all rows up to and including this one in the same order.  The order must
    be total (include a unique key) for the result to be deterministic.  The
    sorted, locally numbered rows are checkpointed to the session's
    checkpoint folder so the offsets and the rows come from the same
    materialised sort; the offsets table has one row per partition and is
    broadcast.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id())
    extra = [T.StructField("_local", T.LongType()), T.StructField("_lsum", T.LongType())]
    schema = T.StructType(tagged.schema.fields + extra)

    def number(batches):
        seen_n: dict[int, int] = {}
        seen_s: dict[int, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            start = seen_n.get(pid, 0)
            local = pd.Series(range(start + 1, start + 1 + len(pdf)), index=pdf.index, dtype="int64")
            if running_sum is not None:
                vals = pdf[running_sum].fillna(0).astype("int64")
                lsum = vals.cumsum() + seen_s.get(pid, 0)
                seen_s[pid] = int(lsum.iloc[-1])
            else:
                lsum = pd.Series(0, index=pdf.index, dtype="int64")
            seen_n[pid] = start + len(pdf)
            yield pdf.assign(_local=local, _lsum=lsum)

    local = tagged.mapInPandas(number, schema).checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_cnt"), F.max("_lsum").alias("_sum"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"),
                            F.coalesce(F.sum("_sum").over(w), F.lit(0)).alias("_soffset"))
    res = local.join(F.broadcast(offsets), "_pid")
    cols = [*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(out)]
    if running_sum is not None:
        cols.append((F.col("_soffset") + F.col("_lsum")).cast("long").alias(sum_out))
    return res.select(*cols)
