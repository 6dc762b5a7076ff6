"""Stretches of text that repeat themselves, found on a grammar of the text and collapsed to one copy.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal)
that holds four periods or more and that neither neighbouring word prolongs.  The words of
many texts are compressed together as Re-Pair does: the most frequent pairs of neighbours
become new symbols, round after round.  Every run then crosses the middle of a symbol or a
border between the symbols that are left, so each symbol is searched once, at one place,
and what it holds is carried over to all places that it stands for.  Last, intervals that
lie in longer ones of the same period are merged into these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import free_name
from plantwatch.llm.words import Words, members, mix, slices, text_bytes, words_of

#: A run holds at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Stretches of up to two to this power words have names of their own; longer ones are compared in parts.
_LONGEST_NAME = 12
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Runs(NamedTuple):
    """Periodic intervals ``[start, end)`` of a word array."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class Borders(NamedTuple):
    """Places between two words, each with the interval around it that is searched."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def repetitive_stretches(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Marks the words that may lie in a run.

    In a run every pair of neighbours occurs three times, so texts fall apart at rarer
    pairs, and only stretches of at least ``LEAST_WORDS`` words remain.  Pairs are counted by
    a short hash: a count may be too high, which only leaves more words, but never too low.
    """
    kept = np.arange(len(word))
    while len(kept) >= LEAST_WORDS:
        pair = mix(word[kept[:-1]] * _SPREAD + word[kept[1:]] + mix(doc[kept[1:]].astype(np.uint64) + _SPREAD))
        slot = (pair >> np.uint64(64 - max(16, int(len(kept)).bit_length() + 2))).astype(np.int64)
        joined = (np.bincount(slot)[slot] >= 3) & (doc[kept[1:]] == doc[kept[:-1]]) & (kept[1:] == kept[:-1] + 1)
        first = np.flatnonzero(np.concatenate(([True], ~joined)))
        size = np.diff(np.append(first, len(kept)))
        left = kept[np.repeat(size >= LEAST_WORDS, size)]
        if len(left) > 0.9 * len(kept):
            return left
        kept = left
    return kept[:0]


class Grammar:
    """Symbols for frequent pairs of neighbours, and all places that each one stands for.

    ``left`` holds the first words of the symbols that remain, ``inside`` the middle of each
    new symbol where it first occurs, and ``at`` the places of the symbols numbered ``rule``.
    """

    def __init__(self, doc: np.ndarray, word: np.ndarray, part: np.ndarray):
        place, size = np.arange(len(word)), np.ones(len(word), np.int64)
        symbol = np.unique(word, return_inverse=True)[1].astype(np.int64)
        joined = np.concatenate((part[1:] == part[:-1], [False]))  # to the next symbol
        at, rule, middle, sizes, left = [place[:0]], [place[:0]], [place[:0]], [np.zeros((2, 0), np.int64)], []
        rules, names = 0, len(word)
        while True:
            here = np.flatnonzero(joined)
            pair = mix(mix(symbol[here].astype(np.uint64) * _SPREAD + symbol[here + 1].astype(np.uint64)) + doc[here].astype(np.uint64))
            order = np.argsort(pair)
            new = np.flatnonzero(np.concatenate(([True], pair[order[1:]] != pair[order[:-1]])))[:len(pair)]
            copies = np.diff(np.append(new, len(pair)))
            count = np.empty(len(pair), np.int64)
            count[order] = np.repeat(copies, copies)
            # a pair that occurs once does so for good, as longer symbols are never more frequent
            joined[here[count < 2]] = False
            weight = np.full(len(place) + 1, -1)
            weight[here] = np.where(count < 2, -1, np.minimum(count, (1 << 23) - 1) << 40 | (pair >> np.uint64(24)).astype(np.int64))
            # a pair is replaced where no neighbouring pair is more frequent; the hash breaks ties
            hit = np.flatnonzero((weight[:-1] >= 0) & (weight[:-1] >= weight[1:]) & (weight[:-1] >= np.roll(weight, 1)[:-1]))
            if not len(hit):
                break
            # one word over and over gives overlapping places, of which every second is taken
            fresh = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))) % 2 == 0]
            _, sample, number = np.unique(symbol[hit] << 32 | symbol[hit + 1], return_index=True, return_inverse=True)
            middle.append(place[hit + 1][sample])
            sizes.append(np.stack((size[hit][sample], size[hit + 1][sample])))
            at.append(place[hit])
            rule.append(number + rules)
            size[hit] += size[hit + 1]
            symbol[hit] = names + rules + number
            joined[hit] = joined[hit + 1]
            rules += len(sample)
            # symbols that nothing can join any more are left as they are
            alone = ~joined & ~np.concatenate(([False], joined[:-1]))
            keep = ~alone
            keep[hit + 1] = alone[hit + 1] = False
            left.append(place[alone])
            place, size, symbol, doc, joined = place[keep], size[keep], symbol[keep], doc[keep], joined[keep]
        self.left = np.sort(np.concatenate([place, *left]))
        self.at, self.rule, middle_at, size_at = np.concatenate(at), np.concatenate(rule), np.concatenate(middle), np.concatenate(sizes, axis=1)
        self.inside = Borders(middle_at, middle_at - size_at[0], middle_at + size_at[1])


class Names:
    """A 64-bit name for every stretch of 1, 2, 4, ... words, to compare stretches at once."""

    def __init__(self, word: np.ndarray, longest: int):
        self.level = [word]
        for k in range(min(_LONGEST_NAME, max(longest, 1).bit_length() - 1)):
            h = self.level[-1]
            self.level.append(mix(mix(h[:-(1 << k)]) * _SPREAD + h[1 << k:]))

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, at most ``most``; backwards if ``step`` is -1."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.level) - 1, -1, -1):
            size, h = 1 << k, self.level[k]
            open_ = np.flatnonzero(most - done >= size)
            while len(open_):
                back = size - 1 if step < 0 else 0
                x, y = a[open_] + step * done[open_] - back, b[open_] + step * done[open_] - back
                open_ = open_[h[x] == h[y]]
                done[open_] += size
                if k < len(self.level) - 1:
                    break
                open_ = open_[most[open_] - done[open_] >= size]
        return done


def runs_at(borders: Borders, names: Names) -> tuple[Runs, np.ndarray]:
    """Periodic intervals that touch a border, as far as they reach in its interval, and their borders.

    A run has two whole periods on one side of the border.  With a period from ``k`` on, the
    ``k`` words next to the border therefore occur again one period further on that side;
    such places are looked up in the sorted names, for ``k`` = 1, 2, 4 and so on.
    """
    found = []
    for level, h in enumerate(names.level):
        k = 1 << level
        wide = np.flatnonzero(borders.high - borders.low >= max(LEAST_WORDS, LEAST_PERIODS * k))
        if not len(wide):
            break
        last = level == len(names.level) - 1
        # only places in wide intervals can be equal to one next to their border
        cover = np.zeros(len(names.level[0]) + 1, np.int64)
        np.add.at(cover, borders.low[wide], 1)
        np.add.at(cover, borders.high[wide], -1)
        inside = np.flatnonzero(np.cumsum(cover)[:len(h)] > 0)
        order = inside[np.argsort(h[inside], kind="stable")]
        new = np.concatenate(([True], h[order[1:]] != h[order[:-1]]))
        number = np.empty(len(h), np.int64)
        number[order] = np.cumsum(new)
        width = len(h) + 1
        key = number[order] * width + order
        for side in (1, -1):
            at, low, high = (x[wide] for x in borders)
            room = high - at if side > 0 else at - low
            ok = room >= 2 * k
            b, anchor = wide[ok], (at if side > 0 else at - k)[ok]
            most = room[ok] // 2 if last else np.minimum(room[ok] // 2, 2 * k - 1)
            near, far = anchor + side * k, anchor + side * most
            base = number[anchor] * width
            lo, hi = np.searchsorted(key, base + np.minimum(near, far)), np.searchsorted(key, base + np.maximum(near, far), "right")
            where, which = members(lo, hi - lo)
            period = np.abs(order[where] - anchor[which])
            b = b[which]
            p, low, high = borders.at[b], borders.low[b], borders.high[b]
            other = p + side * period
            # p and the place one period on are followed forwards and backwards
            first, second = np.minimum(p, other), np.maximum(p, other)
            end = second + names.common(first, second, high - second, 1)
            start = first - names.common(first - 1, second - 1, first - low, -1)
            good = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append((start[good], end[good], period[good], b[good]))
    if not found:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none), none
    start, end, period, b = (np.concatenate(x) for x in zip(*found))
    return Runs(start, end, period), b


def merged(runs: Runs) -> Runs:
    """Only the longest interval of each period, and of equal intervals the one with the smallest period."""
    order = np.lexsort((-runs.end, runs.start, runs.period))
    start, end, period = (x[order] for x in runs)
    if not len(start):
        return runs
    # ends reached so far, counted anew for each period
    floor = np.cumsum(np.concatenate(([False], period[1:] != period[:-1]))) * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + floor)
    keep = np.concatenate(([True], (end + floor)[1:] > reached[:-1]))
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    keep = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))
    return Runs(start[keep], end[keep], period[keep])


def find_runs(doc: np.ndarray, word: np.ndarray) -> Runs:
    """All runs of a word array by start, then period; ``doc`` ascends, and no run reaches over two texts."""
    kept = repetitive_stretches(doc, word)
    if not len(kept):
        return Runs(kept, kept, kept)
    doc, word = doc[kept], word[kept]
    part = np.cumsum(np.concatenate(([False], (doc[1:] != doc[:-1]) | (kept[1:] != kept[:-1] + 1))))
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    bound = np.append(first, len(kept))
    grammar, names = Grammar(doc, word, part), Names(word, int(np.diff(bound).max()))

    inner, rule = runs_at(grammar.inside, names)
    order = np.argsort(grammar.rule, kind="stable")
    places, numbers = grammar.at[order], grammar.rule[order]
    lo, hi = np.searchsorted(numbers, rule), np.searchsorted(numbers, rule, "right")
    where, which = members(lo, hi - lo)
    shift = places[where] - grammar.inside.low[rule[which]]

    between = grammar.left[1:][part[grammar.left[1:]] == part[grammar.left[:-1]]]
    outer, _ = runs_at(Borders(between, bound[part[between]], bound[part[between] + 1]), names)
    runs = merged(Runs(np.concatenate((inner.start[which] + shift, outer.start)),
                       np.concatenate((inner.end[which] + shift, outer.end)),
                       np.concatenate((inner.period[which], outer.period))))
    start = kept[runs.start]
    order = np.lexsort((runs.period, start))
    return Runs(start[order], (start + runs.end - runs.start)[order], runs.period[order])


def _collapsed(texts: pa.Array, words: Words, runs: Runs) -> pa.Array:
    """The texts without repeats: of each run only its first period stays; words are joined by one space."""
    change = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    doc, size = words.doc[keep], (words.end - words.start)[keep]
    spaced = np.append(doc[1:] == doc[:-1], False)[:len(doc)]
    data, _ = text_bytes(texts)
    at, _ = members(words.start[keep], size + spaced)
    # a word's last place holds the space behind it, if another word follows
    out = data[at]
    out[(np.cumsum(size + spaced) - 1)[spaced]] = 32
    ends = np.concatenate(([0], np.cumsum(np.bincount(doc, size + spaced, len(texts))))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())


def collapse_runs(docs: DataFrame, text_column: str = "text", into: str = "runs") -> DataFrame:
    """Replace each whole text by its words without repeats and add the runs that were found.

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0, by start, then period.
    Of every run the first period stays, also where runs overlap; the words left are joined
    by one space.  Null and texts without words give an empty text and an empty list.  All rows
    and other columns stay; if ``into`` is taken, underscores are added to its name.  One pass
    over the table, without a shuffle.
    """
    into = free_name(docs, into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_column):
            texts = b.column(text_column)
            words = words_of(texts, lower=False)
            runs = find_runs(words.doc, words.hash)
            first = np.searchsorted(words.doc, np.arange(b.num_rows))
            owner = words.doc[runs.start]
            values = [pa.array(x.astype(np.int64)) for x in (runs.start - first[owner], runs.end - runs.start, runs.period)]
            ends = np.searchsorted(owner, np.arange(b.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, fields=list(_RUN)))
            columns = [_collapsed(texts, words, runs) if name == text_column else c for name, c in zip(b.schema.names, b.columns)]
            yield pa.RecordBatch.from_arrays([*columns, lists], [*b.schema.names, into])

    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return docs.mapInArrow(run, docs.withColumn(into, F.lit(None).cast(kind)).schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs (doc_id, text)``: number of runs, the one with most periods, digests of all and of the text left.

    ``exponent_milli`` is the longest run's length in thousandths of its period; of equal ones the
    earliest counts, then the one with the shorter period.  Without runs the four columns are null.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longer = F.array_sort("runs", lambda a, b: F.when(a.length * b.period > b.length * a.period, -1)
                          .when(a.length * b.period < b.length * a.period, 1)
                          .when(a.start != b.start, F.when(a.start < b.start, -1).otherwise(1))
                          .otherwise(F.signum(a.period - b.period).cast("int")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"),
                                                               r.period.cast("string")), F.lit("\n")))
    best = found.select("doc_id", "text", "runs", F.get(longer, F.lit(0)).alias("best"), F.array_join(lines, "").alias("lines"))
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
                       F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
