"""Mix documents of several sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mix over its share of the
text.  Every document is repeated as often as a Poisson variable with that mean says,
found by inverting the distribution at a number hashed from the document's id.  The
choice needs no state, so any part of it can be redone after a loss and gives the
same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import Workspace, free_name


def uniform(*columns: Column | str) -> Column:
    """A number in (0, 1) hashed from the columns."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def poisson(rate: Column, chance: Column) -> Column:
    """The least k at which the cumulative Poisson probability with mean ``rate`` reaches ``chance``.

    Terms are added up from k = 0 over a range that leaves out less than a 1e-12th of
    the probability.  They are carried as logarithms, so large rates do not underflow.
    """
    top = F.ceil(rate + 9 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.lit(0).alias("k"))

    def step(s: Column, k: Column) -> Column:
        log = s["log"] + F.log(rate / k)
        return F.when(s["sum"] >= chance, s).otherwise(F.struct(log.alias("log"), (s["sum"] + F.exp(log)).alias("sum"), k.alias("k")))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), top), start, step, lambda s: s["k"])).otherwise(F.lit(0))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, size: float,
                     source_column: str, text_column: str) -> DataFrame:
    """One row per source, ``(mix_source, mix_rate)``: how often its documents appear in the mix on average."""
    sizes = docs.groupBy(F.col(source_column).alias("mix_source")).agg(
        F.sum(F.length(F.coalesce(text_column, F.lit("")))).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (k, float(w))]) if weights else F.lit(None)
        weight = F.coalesce(given[F.col("mix_source")] if weights else given, F.lit(0.0))
    rates = sizes.withColumn("weight", weight)
    chars, total = rates.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))).first()
    rate = size * F.lit(chars or 0.0) * F.col("weight") / F.lit(total or 1.0) / F.col("chars")
    return rates.select("mix_source", F.when(F.col("chars") > 0, rate).otherwise(F.lit(float(size))).alias("mix_rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, size: float = 1.0,
                seed: int = 0, source_column: str = "source", text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Repeat or leave out documents so that sources take their target shares of the text, in random order.

    ``weights`` gives target shares in any unit; sources that it does not name get none.
    Without it, a source's share is its own share of characters to the power
    ``temperature``, which lifts small sources.  ``size`` is the expected length of the
    mix in characters over that of the input.  A null source is a source like any other,
    but can't be named in ``weights``.  Null and empty texts are repeated at their source's
    rate; a source without any characters has the rate ``size``.  All columns stay.  Rows
    that repeat an id are repeated alike.  An empty table gives an empty mix.
    """
    # a stored table has a known size, so Spark broadcasts it if it is small and spares the texts a shuffle by source
    rates = Workspace(docs.sparkSession, "source-mix").store(
        repetition_rates(docs, weights, temperature, size, source_column, text_column), "rates")
    names = {c: free_name(docs, c) for c in ("mix_source", "mix_rate", "mix_copy", "mix_order")}
    rates = rates.withColumnsRenamed({c: names[c] for c in rates.columns})
    copies = poisson(F.col(names["mix_rate"]), uniform(F.lit(seed), F.col(id_column)))
    order = F.col(names["mix_order"])
    return (docs.join(rates, F.col(source_column).eqNullSafe(F.col(names["mix_source"])))
            .withColumn(names["mix_copy"], copies).where(F.col(names["mix_copy"]) > 0)
            .withColumn(names["mix_copy"], F.explode(F.sequence(F.lit(1), F.col(names["mix_copy"]))))
            # rows go to partitions, and stand there, by a hash of document and copy
            .withColumn(names["mix_order"], F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(names["mix_copy"])))
            .repartition(order).sortWithinPartitions(order).select(*docs.columns))


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """A training mix of all documents in which small sources weigh more than their size."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
