"""Source divergence against exact counts in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from plantwatch.llm.source_terms import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, top: int) -> set[tuple]:
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for (lang, source), mine in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {s: c for (g, s), c in uses.items() if g == lang}
        total = sum(groups.values(), Counter())

        def shares(c: Counter) -> dict[str, int]:
            n = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // n for t in kept}

        p, everything = shares(mine), shares(total)
        parts = {"pair": {s: sum((p[t] - q[t])**2 // q[t] for t in kept) for s, c in groups.items() if s != source for q in [shares(c)]},
                 "term": {t: (p[t] - everything[t])**2 // everything[t] for t in kept if mine[t] and p[t] > everything[t]}}
        for part, values in parts.items():
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return out


def test_divergence_matches_exact_counts(spark):
    r = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "ß漢", "longerthaneight", "x" * 70, "x" * 71) for b in "abcdefgh"]
    rows = [(r.choice(["en", "en", "de", None]), r.choice(["s0", "s0", "s1", "S1", "é", None]),
             "".join(r.choice(words[:r.choice([4, 12, len(words)])]) + r.choice([" ", "1", "-", "\n"]) for _ in range(r.choice([0, 2, 9, 60]))))
            for _ in range(150)]
    rows += [("en", "s0", None), ("en", "silent", ""), ("fr", "a", "only once"), ("fr", "b", None), ("en", "s1", "again " * 5000)] + rows[:3] * 2
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("own")).repartition(4)
    for top in (5, 200):
        got = {tuple(x) for x in source_divergence(docs, top_terms=top).collect()}
        assert got == counted(rows, top)
    assert source_divergence(docs.limit(0)).count() == 0
