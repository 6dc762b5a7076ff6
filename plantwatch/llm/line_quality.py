"""Keep documents whose lines are mostly content, not boilerplate.

A linear-chain conditional random field reads a text line by line: what a line
looks like and which kind the line before it is decide whether it is content or
boilerplate.  Viterbi decoding finds the best labels of all lines together, and
the share of words on content lines decides about the document.  Plain counts
(too few words, too much repetition) reject the worst documents beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import free_name
from plantwatch.llm.words import mix, slices, span_hashes, text_bytes, words_of

#: Labelled documents that the field is fitted on, and the longest text among them, in characters.
TRAINING_DOCUMENTS = 2_000
TRAINING_LENGTH = 100_000
#: Training reads longer texts as several runs of so many lines.
_RUN = 64

FEATURES = ("any line", "symbol in every third word or more", "symbol in every tenth word or more", "column bars",
            "mostly capitals", "mostly digits", "ends a sentence", "fewer than 4 words", "20 words or more", "repeats an earlier line",
            "long words", "exclamation in every third word or more", "every third word or more repeats the one before")
#: What the field believes before it sees labels; positive speaks for content.
PRIOR = np.array([1.5, -4.0, -1.0, -3.0, -3.0, -2.0, 1.0, -0.3, 0.7, -1.5, -1.0, -2.0, -3.0])
#: Gain of staying boilerplate or content over changing.
PRIOR_STAY = np.array([0.8, 0.8])
#: Share of words on content lines from which a document stays.
CONTENT_SHARE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Field(NamedTuple):
    weights: np.ndarray
    stay: np.ndarray


class Lines(NamedTuple):
    """Lines with a word, in order: row of the text, number of words, and features as booleans."""

    doc: np.ndarray
    words: np.ndarray
    looks: np.ndarray


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _BARS, _SHOUTS = _table("#*$%&|<>"), _table("|"), _table("!")
_CAPITALS, _DIGITS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_SMALL, _STOPS = _table("abcdefghijklmnopqrstuvwxyz"), _table(".?!:;")


def describe(texts: pa.Array) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts per text and its lines."""
    n = len(texts)
    data, at = text_bytes(texts)
    words = words_of(texts, lower=False)
    if not len(words.doc):
        none = np.zeros(0, np.int64)
        symbols = np.add.reduceat(np.append(_SYMBOLS[data], False), at[:-1]) * (np.diff(at) > 0) if n else none
        return {c: np.zeros(n, np.int64) for c in COUNTS} | {"n_symbols": symbols.astype(np.int64)}, Lines(none, none, np.zeros((0, len(FEATURES)), bool))

    def total(mark: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(mark, dtype=np.int64)))

    n_words = np.bincount(words.doc, minlength=n)
    letters = total((data & 0xC0) != 0x80)
    length = letters[words.end] - letters[words.start]
    symbols = total(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 10) + 1
    first = np.unique(np.concatenate((at[:-1], breaks[breaks < len(data)])))
    first = first[first < len(data)]
    last = np.append(first[1:], len(data))
    last -= data[last - 1] == 10
    word_at = np.searchsorted(words.start, first), np.searchsorted(words.start, last)
    full = word_at[1] > word_at[0]
    first, last, in_line = first[full], last[full], (word_at[1] - word_at[0])[full]
    doc = words.doc[word_at[0][full]]
    line = span_hashes(data, first, last)
    order = np.lexsort((np.arange(len(line)), line, doc))
    again = np.zeros(len(line), bool)
    again[order[1:]] = (line[order[1:]] == line[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])

    def share(table: np.ndarray) -> np.ndarray:
        marks = total(table[data])
        return marks[last] - marks[first]

    capital, small, line_symbols = share(_CAPITALS), share(_SMALL), symbols[last] - symbols[first]
    chars = total(length)
    chars = (chars[word_at[1]] - chars[word_at[0]])[full]
    final = data[words.end[word_at[1][full] - 1] - 1]
    echo = total(np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1]))))
    echo = (echo[word_at[1]] - echo[word_at[0]])[full]
    looks = np.stack([np.ones(len(first), bool), 3 * line_symbols >= in_line, 10 * line_symbols >= in_line, 4 * share(_BARS) >= in_line,
                      capital > small, 2 * share(_DIGITS) > chars, _STOPS[final], in_line < 4, in_line >= 20, again,
                      chars > 12 * in_line, 3 * share(_SHOUTS) >= in_line, 3 * echo >= in_line], axis=1)
    counts = {"n_words": n_words, "word_chars": np.bincount(words.doc, length, n), "n_symbols": symbols[at[1:]] - symbols[at[:-1]],
              "n_dup_lines": np.bincount(doc, again, n), "n_repeat_words": np.bincount(words.doc, repeated(words.doc, words.hash, n_words), n)}
    return {k: v.astype(np.int64) for k, v in counts.items()}, Lines(doc, in_line, looks)


def repeated(doc: np.ndarray, word: np.ndarray, n_words: np.ndarray, window: int = 8) -> np.ndarray:
    """Which words stand in a run of ``window`` words that occurs twice or more in their text."""
    ends = np.cumsum(n_words)
    start = np.flatnonzero(np.arange(len(doc)) + window <= ends[doc])
    run = mix(doc[start].astype(np.uint64) + np.uint64(1 << 33))
    for k in range(window):
        run = run * np.uint64(0x9E3779B97F4A7C15) + word[start + k]
    order = np.argsort(run, kind="stable")
    same = run[order[1:]] == run[order[:-1]]
    twice = np.zeros(len(start), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    cover = np.zeros(len(doc) + 1, np.int64)
    np.add.at(cover, start[twice], 1)
    np.add.at(cover, start[twice] + window, -1)
    return np.cumsum(cover[:-1]) > 0


def decode(gain: np.ndarray, doc: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Best labels of all lines (1: content) by Viterbi decoding, each text on its own.

    ``gain`` is what a line's features add for content over boilerplate.  With two
    labels, the difference of their best scores is all that has to be carried on.
    """
    stay_out, stay_in = map(float, stay)
    lead, before, from_out, from_in = 0.0, -1, [], []
    leads = []
    for g, d in zip(gain.tolist(), doc.tolist()):
        if d != before:
            lead, before = g, d
            from_out.append(-1)
            from_in.append(-1)
        else:
            from_out.append(int(lead > stay_out))      # best label before a boilerplate line
            from_in.append(int(lead + stay_in > 0))    # and before a content line
            lead = g + max(0.0, lead + stay_in) - max(stay_out, lead)
        leads.append(lead)
    labels, follow = np.zeros(len(gain), np.int8), -1
    for k in range(len(leads) - 1, -1, -1):
        label = int(leads[k] > 0) if follow < 0 else follow
        labels[k] = label
        follow = from_in[k] if label else from_out[k]
    return labels


def _slope(runs: np.ndarray, size: np.ndarray, gain: np.ndarray, label: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the field's log-likelihood: per line, and for the two stay gains.

    ``runs`` holds line numbers, one run of lines per row, ``size`` their lengths.
    """
    n, steps = runs.shape
    move = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    there = np.arange(steps) < size[:, None]
    emit = np.ones((n, steps, 2))
    emit[..., 1] = np.where(there, np.exp(np.clip(gain[runs], -30, 30)), 1)
    ahead, behind = np.empty((n, steps, 2)), np.ones((n, steps, 2))
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        step = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        step = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = np.where(there[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
    chance = ahead * behind
    chance /= chance.sum(2, keepdims=True)
    y = label[runs]
    line = np.zeros(len(gain))
    line[runs[there]] = (y - chance[..., 1])[there]
    pair = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    inner = there[:, 1:]
    seen = [((y[:, 1:] == s) & (y[:, :-1] == s) & inner).sum() for s in (0, 1)]
    return line, np.array([seen[s] - pair[..., s, s][inner].sum() for s in (0, 1)])


def fit(doc: np.ndarray, looks: np.ndarray, good: np.ndarray, rounds: int = 3, steps: int = 40) -> Field:
    """Fit the field to labelled texts; ``good`` says of every line whether its text is a good one.

    All lines of good texts are content.  Which lines of the others are boilerplate is
    not known, so they take the labels that the field of the round before gives them.
    The fit starts from the prior and is held near it, so few or one-sided labels do no harm.
    """
    field = Field(PRIOR.copy(), PRIOR_STAY.copy())
    if not len(doc):
        return field
    new = np.concatenate(([True], doc[1:] != doc[:-1]))
    place = np.arange(len(doc)) - np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
    start = np.flatnonzero(place % _RUN == 0)
    size = np.diff(np.append(start, len(doc)))
    runs = np.minimum(start[:, None] + np.arange(size.max()), len(doc) - 1)
    for _ in range(rounds):
        label = np.where(good, 1, decode(looks @ field.weights, doc, field.stay))
        w, stay, seen = field.weights.copy(), field.stay.copy(), np.full(len(PRIOR) + 2, 1e-8)
        for _ in range(steps):
            line, both = _slope(runs, size, looks @ w, label, stay)
            up = np.concatenate((line @ looks - 5 * (w - PRIOR), both - 5 * (stay - PRIOR_STAY)))
            seen += up ** 2
            step = 0.3 * up / np.sqrt(seen)
            w, stay = w + step[:-2], stay + step[-2:]
        field = Field(w, stay)
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit the field on ``TRAINING_DOCUMENTS`` labelled documents, picked by the hash of their id."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            _, lines = describe(b.column("text"))
            bits = lines.looks @ (1 << np.arange(len(FEATURES)))
            ends = np.searchsorted(lines.doc, np.arange(b.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("quality"), pa.ListArray.from_arrays(pa.array(ends), pa.array(bits.astype(np.int32)))],
                                             ["doc_id", "quality", "lines"])

    id_type, kind = docs.schema["doc_id"].dataType.simpleString(), labels.schema["quality"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_LENGTH).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", "text").mapInArrow(run, f"doc_id {id_type}, quality {kind}, lines array<int>").collect())
    rows = sorted((r for r in rows if r["lines"]), key=lambda r: (str(r["doc_id"]), r["lines"]))
    doc = np.repeat(np.arange(len(rows)), [len(r["lines"]) for r in rows]).astype(np.int64)
    bits = np.array([x for r in rows for x in r["lines"]], np.int64)
    good = np.array([r["quality"] > 0 for r in rows], bool)
    return fit(doc, (bits[:, None] >> np.arange(len(FEATURES)) & 1).astype(float), good[doc] if len(rows) else good)


def judge_documents(docs: DataFrame, field: Field, text_column: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct with the counts, ``content_share``, ``base_failed`` and ``kept`` to every document.

    Runs where the rows are, without a shuffle.  Null, empty and blank texts have no
    words, fail and have a content share of 0.  All columns and repeated rows stay; if
    ``into`` is taken, underscores are added to its name.
    """
    into = free_name(docs, into)
    kind = ", ".join(f"{c}: bigint" for c in COUNTS) + ", content_share: double, base_failed: boolean, kept: boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_column):
            counts, lines = describe(b.column(text_column))
            content = decode(lines.looks @ field.weights, lines.doc, field.stay)
            n = counts["n_words"]
            share = np.bincount(lines.doc, content * lines.words, b.num_rows) / np.maximum(n, 1)
            failed = (n < 20) | (100 * counts["n_repeat_words"] > 30 * n)
            found = [*counts.values(), share, failed, ~failed & (share >= CONTENT_SHARE)]
            result = pa.StructArray.from_arrays([pa.array(x) for x in found], [*COUNTS, "content_share", "base_failed", "kept"])
            yield pa.RecordBatch.from_arrays([*b.columns, result], [*b.schema.names, into])

    return docs.mapInArrow(run, docs.withColumn(into, F.lit(None).cast(f"struct<{kind}>")).schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document, the field fitted on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    field = fit_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    q = judge_documents(docs, field).select("doc_id", "quality.*")
    return q.select("doc_id", *COUNTS, "base_failed", "kept", "content_share")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    judged = free_name(docs, "quality")
    return judge_documents(docs, fit_line_field(docs, labels)).where(F.col(judged)["kept"]).select(*docs.columns)
