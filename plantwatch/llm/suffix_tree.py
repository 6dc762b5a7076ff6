"""Score texts with a probabilistic suffix tree over words, learnt from the rest of the corpus.

The tree predicts the next word from the words before it.  A longer context is kept
only if it is frequent and its next words differ enough from those of the shorter
one; each word is scored in the longest context kept.  The tree grows with the corpus,
so it is never held in one place: it is a table of word sequences, each with what it
adds to the score of a text wherever it occurs.  Scoring is a join on the sequence.

Of every next word one occurrence counts as chance and goes to the shorter context.  A
next word seen once is thus predicted like one never seen, and only sequences that
repeat have to be kept to know the whole distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.similar_texts import bitmap_of, is_on
from plantwatch.llm.stored import Workspace
from plantwatch.llm.words import mix, slices, words_of

#: A context must occur this often, however large the corpus is.
LEAST_COUNT = 8
#: Most frequent sequences whose values every task holds (32 bytes each); the values of all others are joined.
NEAR = 1 << 19
#: The sequences of all others are joined in so many parts, one after another, as each part's shuffle files take disk.
PARTS = 4
#: Sequences of all texts are counted in groups of about so many.
GROUP = 1 << 21
#: The sums of up to two to this power texts are added up in one group.
TEXTS = 14
_VALUES = "known", "base", "gain"
#: Added to every word's count, also for one word that was never seen.
_ADD = 0.1
_END, _START = 0, 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of every token: a start, the words and an end per text."""
    w, n = words_of(texts), len(texts)
    size = np.bincount(w.doc, minlength=n) + 2
    first = np.cumsum(size) - size
    token = np.full(len(w.doc) + 2 * n, _END, np.uint64)
    token[first] = _START
    token[np.arange(len(w.doc)) + 2 * w.doc + 1] = w.hash
    doc = np.repeat(np.arange(n), size)
    return doc, np.arange(len(token)) - first[doc], token


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of a sequence from those of the sequence without its last and without its first word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def _in_groups(gram: np.ndarray, groups: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """Values of many sequences as lists, one per group of sequences; a list is one row to shuffle in place of thousands."""
    return _listed(((gram.view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).view(np.int64), **columns)


def _listed(group: np.ndarray, /, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(group, kind="stable")
    group, start = np.unique(group[order], return_index=True)
    ends = pa.array(np.append(start, len(order)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(group), *[pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in columns.values()]], ["group", *columns])


def _flat(lists: pa.Table, *columns: str) -> list[np.ndarray]:
    return [lists.column(c).combine_chunks().flatten().to_numpy() for c in columns]


def _pairs(depth: int, contexts: np.ndarray, repeated: np.ndarray, groups: int):
    """Counts of the sequences of ``depth`` words and a next one that can repeat in a frequent context.

    They come in lists as from :func:`_in_groups`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            _, place, g = _tokens(b.column("text"))
            for _ in range(depth - 1):
                g = np.append(g[:1], _joined(g[:-1], g[1:]))
            at = np.flatnonzero(place >= depth)
            at = at[is_on(contexts, g[at - 1].view(np.int64))]
            at = at[is_on(repeated, g[at].view(np.int64))]
            gram, first, n = np.unique(_joined(g[at - 1], g[at]), return_index=True, return_counts=True)
            yield _in_groups(gram, groups, context=g[at[first] - 1].view(np.int64), shorter=g[at[first]].view(np.int64), n=n.astype(np.int32))
    return run


def _repeating(lists: pa.Table) -> pa.Table:
    """The sequences of one group that occur more than once."""
    context, shorter, n = _flat(lists, "context", "shorter", "n")
    gram = _joined(context.view(np.uint64), shorter.view(np.uint64)).view(np.int64)
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
    total = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else n.astype(np.int64)
    again = total > 1
    at = order[first[again]]
    return pa.table({"context": context[at], "shorter": shorter[at], "n": total[again], "gram": gram[first[again]]})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        word, n = np.unique(words_of(b.column("text")).hash, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(word, np.uint64(_END)).view(np.int64)), pa.array(np.append(n, b.num_rows))], ["gram", "n"])


def grow(work: Workspace, texts: DataFrame, shorter: DataFrame, depth: int, starts: int, groups: int) -> DataFrame | None:
    """The contexts of ``depth`` words with their next words, or None if no context is frequent.

    ``shorter`` has the sequences of ``depth`` words: ``gram``, ``n``, ``log`` (log10 probability
    of the last word) and ``ends`` (whether that is the end of a text).  A context is ``kept`` if
    it saves more nats over the corpus than it has next words of its own.
    """
    contexts = shorter.where(f"n >= {LEAST_COUNT} AND NOT ends").select(F.col("gram").alias("context"), F.col("n").alias("total"))
    if depth == 1 and starts >= LEAST_COUNT:
        contexts = contexts.unionAll(work.spark.sql(f"SELECT {_START}L, {starts}L"))
    if contexts.isEmpty():
        return None
    count = _pairs(depth, bitmap_of(contexts.select("context")), bitmap_of(shorter.where("n > 1").select("gram")), groups)
    # most pairs occur once; those that repeat are stored, so that what was shuffled to find them is gone before the joins
    pairs = work.store(texts.mapInArrow(count, "group long, context array<long>, shorter array<long>, n array<int>")
                       .groupBy("group").applyInArrow(_repeating, "context long, shorter long, n long, gram long"), f"pairs-{depth}")
    work.free_shuffles()
    before = shorter.where("n > 1").select(F.col("gram").alias("shorter"), F.col("log").alias("before"), "ends")
    same = Window.partitionBy("context")
    saved = F.sum(F.expr("n * (after - before)")).over(same) + (F.col("total") - F.sum("n").over(same)) * F.col("other")
    level = (pairs.join(before.hint("shuffle_hash"), "shorter").join(contexts, "context")
             .withColumn("other", F.log10((F.col("total") - F.sum(F.col("n") - 1).over(same)) / F.col("total")))
             .withColumn("after", F.expr("log10((n - 1) / total + power(10, other + before))"))
             .withColumn("kept", saved * float(np.log(10)) > F.count("*").over(same))
             .select("gram", "n", F.expr("if(kept, after, before)").alias("log"), "ends", "context", "total", "kept", "other",
                     F.expr("after - before - other").alias("gain")))
    stored = work.store(level, f"level-{depth}")
    work.drop(f"pairs-{depth}")
    return stored


def most_frequent(values: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows with the greatest ``n``, found without sorting; hashes decide between equal ones."""
    sizes = values.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    n, size = (c.to_numpy() for c in sizes.columns)
    up_to = np.cumsum(size)
    last = int(np.searchsorted(up_to, most, "right"))
    if last == len(n):
        return values
    share = (most - (up_to[last] - size[last])) / size[last]
    return values.where((F.col("n") > int(n[last])) | ((F.col("n") == int(n[last])) & (F.col("gram") < int((share - 0.5) * 2**64))))


class Near:
    """Values of the most frequent sequences, looked up by hash."""

    def __init__(self, gram: np.ndarray, *value: np.ndarray):
        order = np.argsort(gram)
        self.gram, self.value = gram[order], [v[order] for v in value]
        # where the hashes with the same first bits start
        self.shift = 64 - max(len(gram).bit_length(), 1)
        self.half = 1 << 63 - self.shift
        self.first = np.searchsorted(self.gram, np.arange(-self.half, self.half) << self.shift)

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.gram):
            return np.zeros(len(gram), np.int64), np.zeros(len(gram), bool)
        last = len(self.gram) - 1
        at = np.minimum(self.first[(gram >> self.shift) + self.half], last)
        behind = np.flatnonzero(self.gram[at] < gram)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] <= last]
            behind = behind[self.gram[at[behind]] < gram[behind]]
        at = np.minimum(at, last)
        return at, self.gram[at] == gram


#: Per part, the sequences to join and how often each occurs.
_FAR = [f"{name}_{k}" for k in range(PARTS) for name in ("far", "times")]


def _repeats(doc: np.ndarray, gram: np.ndarray, n: int) -> tuple[pa.ListArray, pa.ListArray]:
    """For each of ``n`` texts its distinct sequences and their numbers."""
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1]))[:len(doc)])
    ends = pa.array(np.searchsorted(doc[new], np.arange(n + 1)).astype(np.int32))
    times = np.diff(np.append(new, len(doc))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(gram[new])), pa.ListArray.from_arrays(ends, pa.array(times))


def _coded(near: Near, bitmap: np.ndarray, grown: np.ndarray, longest: int):
    """Per text: the summed values of its sequences that are near, and those that are not but may have a value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            n = b.num_rows
            doc, place, g = _tokens(b.column("text"))
            sums, far = np.zeros((len(near.value), n)), []
            for length in range(1, longest + 1):
                there = place >= length - 1
                if length > 1:
                    # both shorter sequences in one with a value have been counted themselves
                    counted = is_on(grown, g.view(np.int64))
                    there[1:] &= counted[1:] & counted[:-1]
                    g = np.append(g[:1], _joined(g[:-1], g[1:]))
                d, gram = doc[there], g[there].view(np.int64)
                on = is_on(bitmap, gram)
                d, gram = d[on], gram[on]
                at, found = near.find(gram)
                for k, value in enumerate(near.value):
                    sums[k] += np.bincount(d[found], value[at[found]], n)
                far.append((d[~found], gram[~found]))
            far_doc, far_gram = (np.concatenate(x) for x in zip(*far))
            part = far_gram % PARTS
            lists = [x for k in range(PARTS) for x in _repeats(far_doc[part == k], far_gram[part == k], n)]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("held_out"), pa.array(np.bincount(doc, minlength=n) - 1), *map(pa.array, sums), *lists],
                ["id", "held_out", "n_tokens", "known", "base", "gain", *_FAR])
    return run


def _far_in_groups(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, gram, times = b.columns
            size = gram.value_lengths().to_numpy()
            gram = gram.flatten().to_numpy()
            yield _in_groups(gram, groups, row=np.repeat(row.to_numpy(), size), gram=gram, times=times.flatten().to_numpy())
    return run


def _values_in_groups(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = {c: b.column(c).to_numpy() for c in ("gram", "known", "base", "gain")}
            yield _in_groups(columns["gram"], groups, **columns)
    return run


def _summed(far: pa.Table, values: pa.Table) -> pa.Table:
    """What the sequences of one group add to each text that holds them, as one list per group of texts."""
    row, gram, times = _flat(far, "row", "gram", "times")
    there = Near(*_flat(values, "gram", *_VALUES))
    at, found = there.find(gram)
    row, sums = _added(row[found], *[times[found] * v[at[found]] for v in there.value])
    return pa.Table.from_batches([_listed(row >> TEXTS, row=row, **sums)])


def _per_text(lists: pa.Table) -> pa.Table:
    row, sums = _added(*_flat(lists, "row", *_VALUES))
    return pa.table({"row": row} | sums)


def _added(row: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The distinct rows and the sums of their values."""
    row, text = np.unique(row, return_inverse=True)
    return row, {c: np.bincount(text, v, len(row)).astype(float) for c, v in zip(_VALUES, values)}


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", depth: int = 5) -> DataFrame:
    """log10 probability of every whole text, learnt from the rows where ``held_out`` is not true.

    Tokens are the words (no ASCII white space, A to Z lower-cased) and one end.  Returns
    per row the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training),
    ``train_tokens`` (all training tokens), ``base_score`` (words on their own, counts
    raised by a tenth) and ``score`` (the tree, with contexts of up to ``depth`` words).
    Null and empty texts consist of the end alone.  Repeated rows are scored, and learnt
    from, each on its own; a null id is kept.
    """
    work = Workspace(docs.sparkSession, "suffix-tree")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    learnt = texts.where("NOT held_out").select("text")
    counts = work.store(learnt.mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    total, distinct, starts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.expr(f"if(gram = {_END}, n, 0)")), F.lit(0))).first()
    all_log = float(np.log10(total + _ADD * (distinct + 1)))

    levels: list[DataFrame] = []
    shorter: DataFrame | None = counts.select("gram", "n", (F.log10(F.col("n") + _ADD) - all_log).alias("log"), (F.col("gram") == _END).alias("ends"))
    while shorter is not None and len(levels) < depth:
        shorter = grow(work, learnt, shorter, len(levels) + 1, starts, 1 + total // GROUP)
        work.free_shuffles()
        levels += [shorter] if shorter is not None else []

    # a sequence counts as a context with its next word and as a next word in its context
    nothing = F.lit(None).cast("double")
    words = counts.select("gram", "n", F.lit(1.0).alias("known"), (F.log10(F.col("n") + _ADD) - float(np.log10(_ADD))).alias("base"), nothing.alias("gain"), nothing.alias("other"))
    parts = [part for level in levels for part in (level.where("kept").select("gram", "n", nothing, nothing, "gain", nothing),
                                                   level.where("kept").select("context", "total", nothing, nothing, nothing, "other"))]
    # a context has the same values in all of its rows
    once = {c: F.coalesce(F.max(c), F.lit(0.0)) for c in ("known", "base", "gain", "other")}
    values = work.store(reduce(DataFrame.unionAll, parts, words).groupBy("gram")
                        .agg(F.max("n").alias("n"), once["known"].alias("known"), once["base"].alias("base"), (once["gain"] + once["other"]).alias("gain")), "values")
    known_start = work.spark.range(1).select(F.lit(_START).cast("long").alias("gram"))
    grown = bitmap_of(reduce(DataFrame.unionAll, [level.select("gram") for level in levels], counts.select("gram").unionAll(known_start)))
    for name in ("counts", *(f"level-{k + 1}" for k in range(len(levels)))):
        work.drop(name)
    work.free_shuffles()
    near = Near(*[c.to_numpy() for c in most_frequent(values, NEAR).drop("n").toArrow().columns])
    valued = bitmap_of(values.select("gram"))
    work.free_shuffles()
    coded = work.store(texts.mapInArrow(_coded(near, valued, grown, len(levels) + 1),
                                        f"id {id_type}, held_out boolean, n_tokens long, known double, base double, gain double, "
                                        + ", ".join(f"{c} array<{'long' if c.startswith('far') else 'int'}>" for c in _FAR))
                       .withColumn("row", F.monotonically_increasing_id()), "coded")

    sums = []
    groups = 1 + total // (GROUP * PARTS)
    for k in range(PARTS):
        far = coded.select("row", f"far_{k}", f"times_{k}").mapInArrow(_far_in_groups(groups), "group long, row array<long>, gram array<long>, times array<int>")
        there = (values.where(F.pmod("gram", F.lit(PARTS)) == k).select("gram", "known", "base", "gain")
                 .mapInArrow(_values_in_groups(groups), "group long, gram array<long>, known array<double>, base array<double>, gain array<double>"))
        found = far.groupBy("group").cogroup(there.groupBy("group")).applyInArrow(
            _summed, "group long, row array<long>, known array<double>, base array<double>, gain array<double>")
        sums.append(work.store(found.groupBy("group").applyInArrow(_per_text, "row long, known double, base double, gain double"), f"far-{k}"))
        work.free_shuffles()
    work.drop("values")
    far = reduce(DataFrame.unionAll, sums).groupBy("row").agg(*[F.sum(c).alias(f"far_{c}") for c in ("known", "base", "gain")])
    known, base, gain = (F.col(c) + F.coalesce(f"far_{c}", F.lit(0.0)) for c in ("known", "base", "gain"))
    base_score = base + F.col("n_tokens") * (float(np.log10(_ADD)) - all_log)
    return coded.drop(*_FAR).join(far, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", F.round(known).cast("long").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        base_score.alias("base_score"), (base_score + gain).alias("score"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Score every document; a tenth of them, picked by a checksum of the id, is held out from training."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
