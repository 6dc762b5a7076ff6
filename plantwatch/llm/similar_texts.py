"""Join texts whose sets of word n-grams overlap almost fully.

The join is a sparse matrix product, documents by n-grams times its transpose:
entry (i, j) counts the n-grams that i and j share.  Only blocks that can hold a
large enough entry are multiplied, and within a block pairs are discarded as soon
as their sizes or their accumulated overlap rule them out.

Finding the blocks is exact.  If the Jaccard similarity of two sets is at least
t, they differ in at most ``d = (1-t)/(1+t) * (|x|+|y|)`` n-grams.  Deal the
n-grams of both into m parts by hash: at least m - d parts are then equal in both.
Every text has a key per part, and of these only the d + 1 that fewest texts have
are needed: two sets that match have one of them in common.  A text with more than
d keys of its own matches nothing, and passages or phrases that many texts share
do not bring unrelated texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.stored import Workspace, connected_components, free_name
from plantwatch.llm.words import mix, shingles_of, slices, words_of

#: N-grams that one task multiplies at once; larger blocks are cut and compared piece by piece.
BLOCK_NGRAMS = 1 << 21
#: Parts beyond those that may differ, as one in so many of these: more parts tell texts apart better and cost more keys.
SPARE_SHARE = 6
#: Least and most bits of the filters that spare rows without a possible partner a shuffle; the most are 32 MB.
BITMAP_BITS = 1 << 20, 1 << 28
#: Bits of a bitmap that one task sets.
_SLOT = 1 << 20
#: Keys that one task searches for repeated ones.
SLOT_KEYS = 1 << 22
#: Entries expanded at a time while overlaps are accumulated.
_EXPAND = 1 << 21


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands of set sizes: first size, number of parts, and most parts that may differ, per band.

    A set can only match sets of its own band and the two next to it, so the last band
    is the one beyond that of the ``largest`` set.
    """
    first, parts, differ = [1], [], []
    ratio = (100 / percent) ** 2
    while len(parts) < 2 or first[-2] <= largest:
        lo = first[-1]
        hi = max(lo + 1, int(lo * ratio))
        d = (100 - percent) * 2 * (hi - 1) // (100 + percent)
        wanted = 1 + d + d // SPARE_SHARE
        empty = wanted * np.exp(-lo / wanted)
        differ.append(d)
        parts.append(wanted + (ceil(empty + 3 * sqrt(empty)) if d else 0))
        first.append(hi)
    return np.array(first), np.array(parts), np.array(differ)


class Keys(NamedTuple):
    """Block keys in groups: a set's ``need`` rarest keys of a group hold one of any matching set's."""

    row: np.ndarray
    group: np.ndarray
    key: np.ndarray
    need: np.ndarray


def part_keys(row: np.ndarray, gram: np.ndarray, size: np.ndarray, percent: int) -> Keys:
    """The block keys of every set; ``row`` and ``gram`` are sorted, ``size`` is per row.

    Groups 0 and 1 hold the keys of the parts, dealt as in the set's own band and
    the next one.  Empty parts give no key.  A pair could then be missed only if both
    sets have so many empty parts that all their equal parts may be empty, so such sets
    have their n-grams as keys as well, in groups 2 and 3.
    """
    if not len(row):
        return Keys(row, row, gram, row)
    first, parts, differ = size_bands(percent, int(size.max()))
    band = np.searchsorted(first, size, "right") - 1
    reaches_up = 100 * size // percent >= first[band + 1]
    found = []
    for up in (0, 1):
        use = (size > 0) & (reaches_up if up else True)
        b = band + up
        n = np.where(use, parts[b], 0)
        offset = np.cumsum(n) - n
        mine = use[row]
        r, g = row[mine], gram[mine]
        slot = offset[r] + (mix(g + np.uint64(7)) % n[r].astype(np.uint64)).astype(np.int64)
        total = np.zeros(int(n.sum()), np.uint64)
        np.add.at(total, slot, mix(g))
        owner = np.repeat(np.arange(len(size)), n)
        part = np.arange(len(total)) - offset[owner]
        full = np.bincount(slot, minlength=len(total)) > 0
        salt = mix((b[owner] * 2_000_003 + part).astype(np.uint64))
        found.append((owner[full], up, mix(total[full] + salt[full]), differ[b[owner[full]]] + 1))
        thin = use & (np.bincount(owner[~full], minlength=len(size)) >= parts[b] - differ[b])
        r, g = row[thin[row]], gram[thin[row]]
        found.append((r, 2 + up, mix(g ^ mix(b[r].astype(np.uint64) + np.uint64(1 << 40))), size[r] + (-percent * size[r]) // 100 + 1))
    return Keys(*(np.concatenate(x) for x in zip(*((r, np.full(len(r), group), key, need) for r, group, key, need in found))))


def _lists(row: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """A list column with the values of each row; ``row`` ascends."""
    ends = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    row, gram = shingles_of(words_of(texts), words)
    size = np.bincount(row, minlength=len(texts))
    total = np.zeros(len(texts), np.uint64)
    np.add.at(total, row, mix(gram ^ np.uint64(0x5DEECE66D)))
    return row, gram, size, mix(total + size.astype(np.uint64)).view(np.int64)


def _described(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            row, gram, size, node = _sets(b.column("text"), words)
            first = np.zeros(b.num_rows, bool)
            first[np.unique(node, return_index=True)[1]] = True  # copies would only repeat the keys
            use = first & b.column("id").is_valid().to_numpy(zero_copy_only=False) & (size > 0)
            keep = use[row]
            renumber = np.cumsum(use) - 1
            found = part_keys(renumber[row[keep]], gram[keep], size[use], percent)
            r = np.flatnonzero(use)[found.row]
            order = np.lexsort((found.group, r))
            r, group = r[order], found.group[order]
            last = np.append((r[1:] != r[:-1]) | (group[1:] != group[:-1]), True)[:len(r)]
            held = np.diff(np.flatnonzero(last), prepend=-1)
            spare = held - found.need[order][last]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(size), pa.array(node, mask=size == 0), _lists(r, found.key[order], b.num_rows),
                 _lists(r[last], held, b.num_rows), _lists(r[last], spare, b.num_rows)],
                ["id", "size", "node", "keys", "held", "spare"])
    return run


def bitmap_of(numbers: DataFrame, expected: int | None = None) -> np.ndarray:
    """Bits of which one is on wherever a number of the one column lands.

    There are sixteen bits or more per number as long as ``BITMAP_BITS`` allows; beyond that the
    filter lets more rows pass.  ``expected`` is about how many numbers there are, if that is known.
    """
    wanted = 16 * (numbers.count() if expected is None else expected)
    bits = min(max(1 << wanted.bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])
    width = min(bits, _SLOT)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slot of the bitmap the bits that are on, as one list for many numbers."""
        for chunk in _gathered(batches, _SLOT):
            bit = np.sort(chunk & (bits - 1))
            slot, first = np.unique(bit // width, return_index=True)
            ends = pa.array(np.append(first, len(bit)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.ListArray.from_arrays(ends, pa.array((bit % width).astype(np.int32)))], ["slot", "bits"])

    def marked(key: tuple, lists: pa.Table) -> pa.Table:
        on = np.zeros(width, bool)
        on[lists.column("bits").combine_chunks().flatten().to_numpy()] = True
        return pa.table({"slot": pa.array([key[0].as_py()], pa.int64()), "words": pa.array([np.packbits(on, bitorder="little").tobytes()], pa.binary())})

    words = numbers.mapInArrow(listed, "slot long, bits array<int>").groupBy("slot").applyInArrow(marked, "slot long, words binary").toArrow()
    bitmap = np.zeros((bits // width, width // 64), np.uint64)
    for slot, word in zip(words.column("slot").to_pylist(), words.column("words")):
        bitmap[slot] = np.frombuffer(word.as_buffer(), np.uint64)
    return bitmap.ravel()


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The numbers of one column in arrays of about ``size`` or fewer."""
    held, n = [], 0
    for b in batches:
        held.append(b.column(0).drop_null().to_numpy())
        n += len(held[-1])
        if n >= size:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def is_on(bitmap: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Whether each number's bit is on."""
    bit = number & (64 * len(bitmap) - 1)
    return (bitmap[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)) > 0


def repeated_keys(rows: DataFrame, slot_bits: int) -> DataFrame:
    """``number``: the first ``32 + slot_bits`` bits of every key that occurs twice in the lists ``keys``.

    Keys are dealt by their first bits.  Of each list only the gaps between the next 32 bits in sorted
    order are shuffled, byte by byte, which takes two bytes per key in place of eight.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            number = np.sort(b.column("keys").flatten().to_numpy().view(np.uint64) >> np.uint64(32 - slot_bits))
            slot, first = np.unique(number >> np.uint64(32), return_index=True)
            parts = [np.diff(x.astype("<u4"), prepend=np.uint32(0)) for x in np.split(number, first[1:])] if len(slot) else []
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array([x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in parts], pa.binary())],
                                             ["slot", "gaps"])

    def repeated(key: tuple, table: pa.Table) -> pa.Table:
        lists = (np.frombuffer(x.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in table.column("gaps"))
        number = np.sort(np.concatenate([np.cumsum(x, dtype=np.uint32) for x in lists]))
        twice = np.unique(number[1:][number[1:] == number[:-1]])
        return pa.table({"number": twice.astype(np.int64) + (key[0].as_py() << 32)})

    return rows.select("keys").mapInArrow(packed, "slot long, gaps binary").groupBy("slot").applyInArrow(repeated, "number long")


def _shared_keys(bitmap: np.ndarray, slot_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1_000):
                part = batch.slice(k, 1_000)
                key, held, spare = (part.column(c).flatten().to_numpy() for c in ("keys", "held", "spare"))
                groups = part.column("held").value_lengths().to_numpy()
                node = np.repeat(part.column("node").fill_null(0).to_numpy(), groups)
                place = np.arange(len(node)) - np.repeat(np.cumsum(groups) - groups, groups)
                on = is_on(bitmap, (key.view(np.uint64) >> np.uint64(32 - slot_bits)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[on])] + [pa.array(np.repeat(x, held)[on]) for x in (node, place, spare)],
                    ["key", "node", "part", "spare"])
    return run


def _with_sets(words: int, bitmap: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            on = is_on(bitmap, batch.column("number").to_numpy())
            for b in slices(iter([batch.filter(pa.array(on))]), "text"):
                row, gram, _, node = _sets(b.column("text"), words)
                yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(node), _lists(row, gram, b.num_rows)], ["id", "node", "grams"])
    return run


def linked_rows(row: np.ndarray, gram: np.ndarray, n: int, percent: int) -> np.ndarray:
    """For each of ``n`` sets, the smallest row it is linked with, directly or through others.

    Rows of the product are computed a few at a time, always for the smallest
    groups found so far.  The rows of the largest group are never needed: every
    pair across groups is seen from the other side.  A block of near copies thus
    costs a few products, not one per pair.
    """
    size = np.bincount(row, minlength=n)
    _, column, df = np.unique(gram, return_inverse=True, return_counts=True)
    shared = df[column] > 1
    r, c = row[shared], column[shared]
    by_column = np.argsort(c, kind="stable")
    holders, start = r[by_column], np.concatenate(([0], np.cumsum(np.bincount(c, minlength=len(df)))))
    first = np.searchsorted(r, np.arange(n + 1))
    group, done, batch = np.arange(n), np.zeros(n, bool), 1
    while True:
        members = np.bincount(group, minlength=n)
        todo = np.flatnonzero(~done & (group != int(members.argmax())))
        if not len(todo):
            return group
        todo = todo[np.argsort(members[group[todo]], kind="stable")][:batch]
        batch = min(2 * batch, max(1, _EXPAND // n), 256)
        done[todo] = True
        overlap = np.zeros(len(todo) * n, np.int64)
        at = np.repeat(np.arange(len(todo)), first[todo + 1] - first[todo])
        cols = np.concatenate([c[first[i]:first[i + 1]] for i in todo])
        length = start[cols + 1] - start[cols]
        ends = np.cumsum(length)
        lo = 0
        while lo < len(cols):
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _EXPAND, "right")))
            k = length[lo:hi]
            inner = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
            other = holders[np.repeat(start[cols[lo:hi]], k) + inner]
            overlap += np.bincount(np.repeat(at[lo:hi], k) * n + other, minlength=len(overlap))
            lo = hi
        overlap = overlap.reshape(len(todo), n)
        union = size[todo][:, None] + size[None, :] - overlap
        match = (overlap > 0) & (100 * overlap >= percent * union)
        for k in np.flatnonzero(match.any(1)):
            ids = np.unique(np.append(group[match[k]], group[todo[k]]))
            if len(ids) > 1:
                group[np.isin(group, ids)] = ids[0]


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = table.column("grams").combine_chunks()
        values = grams.flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(table)), grams.value_lengths().to_numpy())
        group = linked_rows(row, values, len(table), percent)
        linked = np.flatnonzero(group != np.arange(len(table)))
        ids = table.column("id")
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(group[linked]))})
    return run


def group_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        words: int = 5, percent: int = 80, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of ``percent`` or more over ``words``-word n-grams.

    Returns one row per input row: the id under its own name, ``n_shingles`` (size
    of the text's set) and ``component_id`` (smallest id reachable over links, itself
    included).  Words are runs of characters other than ASCII white space, with A to Z
    lower-cased.  A text with fewer than ``words`` words has its whole sequence as its
    one n-gram; null, empty and blank texts have no n-gram and link with nothing.
    Repeated rows belong together; a row without id is linked with nothing and has a
    null component.  Other columns are ignored.  An empty table gives an empty result.

    Exact copies share one node from the start, so a text that fills a third of the
    table costs as much as one that occurs twice.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "similar-texts")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = work.store(texts.mapInArrow(_described(words, percent), f"id {id_type}, size long, node long, keys array<long>, held array<long>, spare array<long>"), "rows")

    # the key lists are large, so they are kept apart from what is needed to the end
    described = work.store(rows.select("id", "size", "node"), "described")
    n_keys = rows.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    slot_bits = min((n_keys // SLOT_KEYS).bit_length(), 31)
    bitmap = bitmap_of(repeated_keys(rows, slot_bits), expected=n_keys // 4)
    keyed = (rows.select("node", "keys", "held", "spare")
             .mapInArrow(_shared_keys(bitmap, slot_bits), "key long, node long, part long, spare long").distinct())
    frequent = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    # of a text's keys, those that no other text has come first, so all shared ones beyond its spare keys are left
    text = Window.partitionBy("node", "part")
    rarest = work.store(
        keyed.join(frequent, "key")
        .select("key", "node", "spare", F.count("*").over(text).alias("shared"), F.row_number().over(text.orderBy("texts", "key")).alias("place"))
        .where("place <= shared - spare").select("key", "node"), "rarest")
    work.drop("rows")
    hubs = rarest.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last").select("key", "b")
    candidates = rarest.join(hubs, "key").where("node <> b").select(F.col("node").alias("a"), "b")
    blocks = connected_components(work, candidates, "blocks")

    # one text stands for all its copies
    nodes = work.store(described.where("node IS NOT NULL AND id IS NOT NULL").groupBy("node")
                       .agg(F.min("id").alias("id"), F.first("size").alias("size")), "nodes")
    members = work.store(nodes.join(blocks, "node").withColumnRenamed("component", "block"), "members")
    pieces = members.groupBy("block").agg(F.ceil(F.sum("size") / block_ngrams).cast("int").alias("pieces"))
    # the filter may let other texts pass, the join does not
    sets = (texts.where("id IS NOT NULL").withColumn("number", F.xxhash64("id"))
            .mapInArrow(_with_sets(words, bitmap_of(members.select(F.xxhash64("id")))), f"id {id_type}, node long, grams array<long>")
            .join(members.join(pieces, "block").select("id", "node", "block", "pieces"), ["id", "node"]))
    # a block that was cut is compared piece against piece
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))
    links = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select("id", "grams", "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .groupBy("block", "i", "j").applyInArrow(_links(percent), f"a {id_type}, b {id_type}"))
    groups = connected_components(work, links, "groups")

    named = nodes.select("node", F.col("id").alias("least_id")).join(
        groups.select(F.col("node").alias("least_id"), "component"), "least_id", "left")
    return (described.join(named, "node", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "least_id", "id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, with all its columns.

    Rows that repeat an id are one document and stay or go together; rows without id all stay.
    """
    groups = group_similar_texts(docs, id_column, text_column, words, percent)
    copies = Workspace(docs.sparkSession, "copies").store(
        groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "copies")
    number, bitmap = free_name(docs, "number"), bitmap_of(copies.select(F.xxhash64(id_column)))

    def passing(suspect: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                on = is_on(bitmap, b.column(number).to_numpy())
                yield b.filter(pa.array(on == suspect)).drop_columns([number])
        return docs.withColumn(number, F.xxhash64(id_column)).mapInArrow(run, docs.schema)

    # only documents that may be copies have to be looked up
    looked_up = passing(True).join(copies, id_column, "left_anti").select(*docs.columns)
    return passing(False).unionAll(looked_up)


def similar_documents(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word n-grams."""
    return group_similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
