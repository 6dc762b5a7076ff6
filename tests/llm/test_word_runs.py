"""Runs of repeated words against a search that tries every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from plantwatch.llm.word_runs import collapse_runs, run_digests


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repeating_text(r: random.Random) -> str:
    words: list[str] = []
    while len(words) < r.choice([3, 10, 60, 400]):
        unit = [r.choice("abcdefgh"[:r.choice([1, 2, 3, 8])]) for _ in range(r.choice([1, 2, 3, 7, 20, 50]))]
        if r.random() < 0.3:
            unit = unit * r.choice([2, 4, 6]) + unit[:1]
        words += unit * r.choice([1, 1, 3, 4, 5, 9]) + unit[:r.randrange(len(unit) + 1)]
    return "".join(w + r.choice([" ", "\n", "  ", "\t"]) for w in words)


def test_runs_and_collapsed_texts_match_a_search_over_all_periods(spark):
    r = random.Random(11)
    texts = [repeating_text(r) for _ in range(300)]
    texts += [None, "", " \n", "one", "a " * 5, "a " * 6, "A a " * 3, "x y " * 4000, "é ü " * 4 + "é", "word" * 9000, texts[0], texts[0]]
    texts.append(" ".join(f"w{i % 900}" for i in range(20_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("taken"))
    rows = collapse_runs(docs.repartition(5)).collect()
    assert len(rows) == len(texts) and {x["runs"] for x in rows} == {"taken"}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        # the long text has one period only, which need not be searched for
        want = [(0, 20_000, 900)] if row["doc_id"] == len(texts) - 1 else all_runs(words)
        assert [tuple(x) for x in row["runs_"]] == want
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_run_with_most_periods_is_reported(spark):
    text = "a b a b a b a b a . c c c c c c . d e d e d e d e d"
    docs = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    one, two, three = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (3, 10, 6, 1, 6000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,9,2\n10,6,1\n17,9,2\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b . c . d e").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(two)[1:7] == (0, None, None, None, None, empty)
    assert tuple(three)[6:] == (empty, empty)
    assert run_digests(docs.limit(0)).count() == 0
