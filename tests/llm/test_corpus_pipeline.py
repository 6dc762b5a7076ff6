"""The whole pipeline on stored documents: each stage's decisions hold in the final mix."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plantwatch.llm.line_quality import keep_good_documents
from plantwatch.llm.pseudonyms import pseudonym_key
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str) -> set[tuple[str, ...]]:
    words = WORD.findall(text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_takes_effect(spark, folder):
    raw = scale_dir(folder)
    docs = spark.read.parquet(f"{raw}/documents.parquet")
    rows = corpus_pipeline.run(spark, raw).collect()
    mixed = {r["doc_id"]: r for r in rows}
    assert rows and set(docs.columns) < set(rows[0].asDict())
    good = {r["doc_id"]: r["text"] for r in keep_good_documents(docs, spark.read.parquet(f"{raw}/labels.parquet")).collect()}
    assert set(mixed) <= set(good)
    sets = {i: shingles(good[i] or "") for i in mixed}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b]) if abs(len(sets[a]) - len(sets[b])) < 0.2 * max(len(sets[a]), len(sets[b]), 1) else 0
        assert not both or both < 0.8 * len(sets[a] | sets[b]), (a, b)
    private = corpus_pipeline.personal_data(spark, docs.where(F.col("doc_id").isin(list(mixed))), raw)
    assert {r["doc_id"]: r["text"] for r in private.collect()} == {i: r["text"] for i, r in mixed.items()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    assert all(r["tokens"] == library.encode(r["text"] or "", add_special_tokens=False).ids for r in mixed.values())
    assert pseudonym_key(spark) is not None


def test_documents_without_a_length_column(spark):
    docs = spark.createDataFrame([(1, "mail to someone@example.com", "s"), (2, None, "s")], "doc_id long, text string, source string")
    one, two = corpus_pipeline.personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert "someone" not in one["text"] and two["text"] is None and one.asDict().keys() == {"doc_id", "text", "source"}
