"""Packed sequences give back every token of every text, fill up, and keep similar texts together."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantwatch.llm.packing import END_TOKEN, hilbert_keys, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_the_curve_visits_every_cell_one_step_at_a_time():
    for axes, bits in [(2, 4), (3, 3), (4, 2)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_pieces_hold_all_tokens_once(spark):
    r = random.Random(4)
    topics = [[f"{t}{k}" for k in range(30)] for t in ("river", "metal", "sonata", "cell")]
    texts = [" ".join(r.choice(topics[i % 4]) for _ in range(r.choice([1, 20, 200]))) for i in range(120)]
    texts += [None, "", " ", "A</w> é 漢字 <|endoftext|>", " ".join(topics[0]) * 300]
    copied = next(i for i, t in enumerate(texts) if len(t.split()) >= 20)
    texts += [texts[copied]] * 2
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(5)
    docs = docs.unionAll(docs.where("doc_id = 7"))
    pieces = pack_documents(docs, VOCABULARY, sequence_tokens=256).collect()
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()

    line = defaultdict(list)
    for p in pieces:
        assert p["start"] == "mine" and p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and p["length"] == len(p["ids"]) > 0
        line[p["sequence_id"]].append((p["offset"], p["doc_id"], p["start_"], p["ids"], p["doc_tokens"]))
    whole, order = [], []
    for k in sorted(line):
        at = 0
        for offset, doc, start, ids, tokens in sorted(line[k]):
            assert offset == at
            at += len(ids)
            if start == 0:
                whole.append((doc, []))
                order.append(doc)
            assert whole[-1][0] == doc and len(whole[-1][1]) == start
            whole[-1][1].extend(ids)
        assert at == 256 or k == max(line)
    assert sorted(line) == list(range(len(line)))
    want = sorted((i, library.encode(texts[i] or "", add_special_tokens=False).ids + [END_TOKEN]) for i in [*range(len(texts)), 7])
    assert sorted(whole) == want
    # equal texts are neighbours, and longer texts mostly lie next to one on their own topic
    copies = [order.index(i) for i in (copied, len(texts) - 2, len(texts) - 1)]
    assert max(copies) - min(copies) == 2
    long = [i % 4 for i in order if i < 120 and len((texts[i] or "").split()) >= 20]
    assert np.mean(np.array(long[1:]) == np.array(long[:-1])) > 0.6
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
    assert pack_documents(docs.select("doc_id", "text"), VOCABULARY, with_ids=False).columns == [
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
