"""How the word use of each source departs from that of other sources and of its whole language.

Terms are counted without building a string per word: every term start in the bytes of an
Arrow batch gives a pointer, the pointers of a slice are sorted by what they point at, and
each stretch of equal terms then gives the term's documents and its uses per source.  Only
these counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.stored import Workspace
from plantwatch.llm.words import members, slices, text_bytes

#: Shares of words are whole billionths.
SHARE_UNIT = 1_000_000_000
#: Terms are first compared eight bytes at a time; what is left after so many bytes is compared at once.
_STEPWISE_BYTES = 64
#: Masks for the first 0 to 8 bytes of a word of eight.
_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters A to Z and every byte of characters beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def term_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, and where each term starts and ends in them."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    letter = np.concatenate(([False], _LETTER[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(letter[1:-1] & (~letter[:-2] | cut[:-1]))
    end = np.flatnonzero(letter[1:-1] & (~letter[2:] | cut[1:])) + 1
    return data, start, end


def sorted_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers ``start`` by their terms, and which of them begin another term.

    A quicksort on many keys with characters of eight bytes: all pointers are sorted by their
    first character, then only stretches of equal ones by the next, and so on.  Equal terms
    stay in the order of the text.
    """
    wide = np.ndarray(len(data) + 1, ">u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))

    def character(which: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(start[which] + depth, end[which])
        return wide[at].astype(np.uint64) & _FIRST_BYTES[np.minimum(end[which] - at, 8)]

    first = character(np.arange(len(start)), 0)
    order = np.argsort(first, kind="stable")
    new = np.ones(len(start), bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    depth = 8
    while True:
        number = np.cumsum(new) - 1
        longer = np.bincount(number, end[order] - start[order] > depth) > 0
        at = np.flatnonzero((longer & (np.bincount(number) > 1))[number]) if len(order) else number
        if not len(at):
            return order, new
        which, group = order[at], number[at]
        if depth < _STEPWISE_BYTES:
            key = character(which, depth)
        else:
            rest = [data[s:e].tobytes() for s, e in zip((start[which] + depth).tolist(), end[which].tolist())]
            ranks = {x: k for k, x in enumerate(sorted(set(rest)))}
            key = np.fromiter(map(ranks.__getitem__, rest), np.uint64, len(rest))
        resorted = np.lexsort((key, group))
        order[at], key = which[resorted], key[resorted]
        new[at[1:]] |= key[1:] != key[:-1]
        if depth >= _STEPWISE_BYTES:
            return order, new
        depth += 8


def count_terms(docs: DataFrame) -> DataFrame:
    """Uses and documents of every term per ``lang`` and ``source`` of ``docs (lang, source, text)``, none of them null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            lang, source = (b.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            # with texts in order of their sources, equal terms of a source lie next to each other
            by_group = np.argsort(group, kind="stable")
            texts, group = b.column("text").take(pa.array(by_group)), group[by_group]
            data, start, end = term_starts(texts)
            if not len(start):
                continue
            order, new = sorted_terms(data, start, end)
            doc = np.searchsorted(text_bytes(texts)[1], start[order], "right") - 1
            other = np.concatenate(([True], new[1:] | (group[doc[1:]] != group[doc[:-1]])))
            first = np.flatnonzero(other)
            fresh = np.cumsum(np.concatenate(([True], other[1:] | (doc[1:] != doc[:-1]))))
            documents = np.diff(np.append(fresh[first], fresh[-1] + 1))
            begin, size = start[order[first]], (end - start)[order[first]]
            ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data[members(begin, size)[0]]))
            which = group[doc[first]]
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(which // len(source.dictionary))),
                source.dictionary.take(pa.array(which % len(source.dictionary))), terms,
                pa.array(np.diff(np.append(first, len(order)))), pa.array(documents)], ["lang", "source", "term", "uses", "documents"])

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, uses long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """One more than the billionths that ``uses + 1`` are of ``all_uses + terms``, exactly."""
    exact = "decimal(20,0)"
    part = (uses + 1).cast(exact) * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (all_uses + terms).cast(exact))


def distance(p: Column, q: Column) -> Column:
    """The whole part of ``(p - q)² / q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the word use of all sources of each language.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty texts.  A term is a run of
    letters, A to Z lower-cased; a language's terms are those in ``least_documents`` of its
    documents.  Each source and the language as a whole give every term a share, smoothed by one
    use.  Rows of part ``pair`` hold the summed chi-square distance from a source to each other
    source of its language (``item``), rows of part ``term`` the terms that a source uses more than
    its language does, the ``top_terms`` most telling ones.  ``rank`` counts from 1 per source and
    part, by ``value`` downwards, then by ``item``.  Sources without a term are compared like
    any other; repeated rows are documents of their own; an empty table gives no rows.

    Pairs of sources are only met at terms that both use.  What terms of one source alone add
    follows from how often each number of uses occurs, so rare terms cost nothing per pair.
    """
    work = Workspace(docs.sparkSession, "source-terms")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = work.store(
        count_terms(docs).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("all_uses"), F.collect_list(F.struct("source", "uses")).alias("by"))
        .where(F.col("documents") >= least_documents).drop("documents"), "terms")
    used = terms.select("lang", "term", "all_uses", F.inline("by"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_uses"))
    # one row per source, with the share that it gives to a term it never uses
    sources = work.store(
        docs.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("source_uses"), F.count("*").alias("own_terms")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_uses"), F.col("terms"))).otherwise(1)), "sources")

    own = share(F.col("uses"), F.col("source_uses"), F.col("terms"))
    overall = share(F.col("all_uses"), F.col("lang_uses"), F.col("terms"))
    telling = (used.join(sources, ["lang", "source"]).withColumn("p", own).withColumn("q", overall).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")))

    def side(name: str) -> DataFrame:
        return sources.select("lang", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "source_uses", "own_terms", "unused")], "terms")

    def shared(name: str) -> Column:
        return share(F.col(f"{name}_uses"), F.col(f"{name}_source_uses"), F.col("terms"))

    # terms that both use: their distance takes the place of that to an unused term
    both = (terms.select("lang", "by", F.inline("by").alias("a_source", "a_uses")).select("*", F.inline("by").alias("b_source", "b_uses"))
            .where("a_source <> b_source").groupBy("lang", "a_source", "b_source", "a_uses", "b_uses").agg(F.count("*").alias("n"))
            .join(side("a"), ["lang", "a_source"]).join(side("b").drop("terms"), ["lang", "b_source"])
            .withColumn("p", shared("a")).withColumn("q", shared("b"))
            .withColumn("value", distance(F.col("p"), F.col("q")) - distance(F.col("p"), F.col("b_unused"))
                        - distance(F.col("a_unused"), F.col("q")) + distance(F.col("a_unused"), F.col("b_unused")))
            .groupBy("lang", "a_source", "b_source").agg(F.sum(F.col("value") * F.col("n")).alias("value")))
    # terms of one of the two, as if the other never used them
    sizes = used.groupBy("lang", "source", "uses").agg(F.count("*").alias("n"))
    one = sizes.select("lang", F.col("source").alias("a_source"), F.col("uses").alias("a_uses"), "n").join(side("a"), ["lang", "a_source"])
    one = one.select("lang", "a_source", "a_unused", shared("a").alias("p"), "n")
    others = side("b").select("lang", "b_source", "b_unused")
    ahead = one.join(others, "lang").where("a_source <> b_source")
    there = ahead.groupBy("lang", "a_source", "b_source").agg(F.sum(distance(F.col("p"), F.col("b_unused")) * F.col("n")).alias("value"))
    back = (ahead.groupBy("lang", F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"))
            .agg(F.sum(distance(F.col("b_unused"), F.col("p")) * F.col("n")).alias("value")))
    # and all other terms
    rest = (side("a").join(side("b").drop("terms"), "lang").where("a_source <> b_source")
            .select("lang", "a_source", "b_source",
                    (distance(F.col("a_unused"), F.col("b_unused")) * (F.col("terms") - F.col("a_own_terms") - F.col("b_own_terms"))).alias("value")))
    pairs = (both.unionByName(there).unionByName(back).unionByName(rest).groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value"))
             .select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), "value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(telling.withColumn("rank", place).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of all sources of the documents in ``sf_dir``."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
