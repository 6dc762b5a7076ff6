"""Turn raw documents into a tokenized training mix.

Stages run in order, each on all that the one before it kept.  Every stage's result is
written as Parquet to the session's shared folder and read from there, so a lost
executor never costs more than part of one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.bpe import encode_texts
from plantwatch.llm.line_quality import keep_good_documents
from plantwatch.llm.pseudonyms import pseudonym_key, pseudonymize
from plantwatch.llm.similar_texts import keep_one_per_group
from plantwatch.llm.source_mix import mix_sources
from plantwatch.llm.stored import Workspace, free_name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that are mostly content go on."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word n-grams, one goes on."""
    return keep_one_per_group(docs).select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by pseudonyms of the same format; lengths follow the new text."""
    count, private = free_name(docs, "n_pseudonyms"), pseudonymize(docs, pseudonym_key(spark))
    if "n_chars" in docs.columns:
        changed = F.length("text").cast(docs.schema["n_chars"].dataType)
        private = private.withColumn("n_chars", F.when(F.col(count) > 0, changed).otherwise(F.col("n_chars")))
    return private.select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out so that small sources weigh more, and shuffled."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every text gets its token ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the tokenized mix."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if k:
            work.drop(STAGES[k - 1][0].replace(" ", "-"))
    return docs
