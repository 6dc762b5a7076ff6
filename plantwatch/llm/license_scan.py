"""Find licence notices through a positional index of rare words.

Templates are whole notices, and short phrases that name a licence.  How many texts have
each template word tells which words are rare.  The index holds the rarest words of each
notice with their positions.  Where a text has such words, each one tells where the notice
would begin; a notice is there if most of its rare words agree, give or take a few words,
and if the phrases that it can't do without stand in the text.  Names must stand word for
word: the places of their rarest word are intersected with those of the others.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.license_texts import NOTICES, Notice
from plantwatch.llm.stored import Workspace, ascii_lower

#: Everything that parts words: all ASCII characters other than letters and digits.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Rare words of each notice that are indexed, and the share of them that must agree on where it begins.
INDEXED_WORDS, LEAST_SHARE = 16, 0.6
#: Words that agree may differ by so many places, as words were added or left out between them.
SHIFT = 8


class Template(NamedTuple):
    label: str
    family: str
    phrase: str


#: Phrases that name a licence, and longer or rarer ones that tell its version or kind.
BASE = (Template("gpl", "gpl", "gnu general public license"), Template("apache", "apache", "apache license"),
        Template("cc-by", "cc", "cc by"), Template("mit", "mit", "mit license"))
DETAILED = (Template("gpl-2.0", "gpl", "gnu general public license version 2"), Template("gpl-3.0", "gpl", "gnu general public license version 3"),
            Template("lgpl", "lgpl", "gnu lesser general public license"), Template("agpl", "agpl", "gnu affero general public license"),
            Template("apache-2.0", "apache", "apache license version 2 0"), Template("cc-by-nc", "cc", "cc by nc"),
            Template("cc-by-sa", "cc", "cc by sa"), Template("cc-by-nd", "cc", "cc by nd"), Template("cc-by-4.0", "cc", "cc by 4 0"),
            Template("bsd", "bsd", "bsd license"), Template("bsd-2-clause", "bsd", "bsd 2 clause"), Template("bsd-3-clause", "bsd", "bsd 3 clause"),
            Template("mpl", "mpl", "mozilla public license"), Template("isc", "isc", "isc license"))
#: Tags that name the licence of a source file.
TAGS = tuple(Template(label, "tag", f"spdx license identifier {name}") for label, name in (
    ("mit", "mit"), ("isc", "isc"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("apache-2.0", "apache 2 0"),
    ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("mpl", "mpl 2 0")))


def _begins(phrase: str, frequency: dict[str, int]) -> Column:
    """Places in ``hits`` where all words of the phrase stand one after another, rarest word first."""
    words = sorted(enumerate(phrase.split()), key=lambda w: (frequency.get(w[1], 0), w[0]))

    def would_begin(offset: int, word: str) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["place"] - offset)

    return reduce(F.array_intersect, [would_begin(*w) for w in words])


def notice_words(notice: Notice) -> list[str]:
    return [w for w in re.split(_BREAK, notice.text.lower()) if w]


def notice_index(notices: tuple[Notice, ...], frequency: dict[str, int]) -> list[tuple[str, str, int, int]]:
    """``word, label, position, of``: where the rarest words of each notice stand in it, and how many were indexed."""
    rows = []
    for notice in notices:
        words = notice_words(notice)
        rarest = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[:INDEXED_WORDS]
        rows += [(w, notice.label, k, len(rarest)) for k, w in enumerate(words) if w in rarest]
    return rows


def find_notices(hits: DataFrame, index: DataFrame) -> DataFrame:
    """``row, notices``: of each text the labels of notices of which enough rare words agree, each with the ``share`` that does.

    ``hits`` has ``row`` and ``rare``, the words and places; ``index`` is that of ``notice_index``, whose size
    doesn't depend on the texts.  Beginnings are sorted into stretches that overlap by half, so
    words that agree meet in at least one of them, and a text with very many notices is only counted.
    """
    begins = (hits.select("row", F.inline("rare")).join(F.broadcast(index), "word")
              .withColumn("begin", F.col("place") - F.col("position")))
    stretch = F.explode(F.array(*[F.struct(F.lit(k).alias("half"), F.floor((F.col("begin") + k * SHIFT) / (2 * SHIFT)).alias("at")) for k in (0, 1)]))
    agreeing = (begins.select("row", "label", "of", "word", stretch.alias("stretch")).groupBy("row", "label", "of", "stretch")
                .agg((F.size(F.collect_set("word")) / F.col("of")).alias("share")).where(F.col("share") >= LEAST_SHARE))
    return (agreeing.groupBy("row", "label").agg(F.max("share").alias("share"))
            .groupBy("row").agg(F.collect_list(F.struct("label", "share")).alias("notices")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", base: tuple[Template, ...] = BASE,
                  detailed: tuple[Template, ...] = DETAILED + TAGS, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence names and notices in every whole text.

    Words are runs of letters and digits, any non-ASCII character counting as a letter,
    with A to Z lower-cased.  Returns one row per input row: the id, ``n_words``,
    ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (where the first
    and the last of them begin, counted from 0, else null), ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined; the latter with the detailed ones and those of notices),
    and ``score``: the share of a notice's rare words that is there, or of its family's longest
    name that a name shows, whichever is greatest, and 0 without any.  Null and empty texts
    have no words.  Other columns are ignored, repeated rows stay.
    """
    work = Workspace(docs.sparkSession, "licenses")
    names = (*base, *detailed)
    known = sorted({w for t in names for w in t.phrase.split()})
    words = F.split(ascii_lower(F.coalesce(text_column, F.lit(""))), _BREAK, -1)
    listed = docs.select(F.col(id_column).alias("id"), words.alias("words"))

    # at most one row per template word comes back
    wanted = sorted({w for n in notices for w in notice_words(n)} | set(known))
    counts = listed.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(wanted)))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    index = notice_index(notices, frequency)
    rare = sorted({r[0] for r in index})

    # a text that begins or ends with a break gives an empty word there
    padded = F.col("words")[0] == ""
    last_padded = (F.size("words") > 1) & (F.element_at("words", -1) == "")

    def places(some: list[str]) -> Column:
        there = F.filter(F.transform("words", lambda w, i: F.when(w.isin(some), F.struct(w.alias("word"), (i - F.col("skip")).alias("place")))), lambda h: h.isNotNull())
        return F.when(F.arrays_overlap("words", F.array(*map(F.lit, some))), there)

    phrases = sorted({p for n in notices for p in n.mandatory})
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    least = min((of for *_, of in index), default=0) * LEAST_SHARE
    hits = work.store(
        listed.withColumn("skip", padded.cast("int"))
        .select("id", "words", (F.size("words") - F.col("skip") - last_padded.cast("int")).cast("long").alias("n_words"), places(known).alias("hits"), places(rare).alias("rare"))
        .withColumn("rare", F.when(F.size("rare") >= least, F.col("rare")))
        .withColumn("phrases", F.when(F.col("rare").isNotNull(), F.filter(F.array(*[F.when(F.contains(line, F.lit(f" {p} ")), p) for p in phrases]), lambda p: p.isNotNull())))
        .drop("words").withColumn("row", F.monotonically_increasing_id()), "hits")

    begins = [_begins(t.phrase, frequency).alias(f"name{k}") for k, t in enumerate(names)]
    spark_index = docs.sparkSession.createDataFrame(index, "word string, label string, position int, of int")
    found = hits.select("row", "id", "n_words", "phrases", *begins).join(find_notices(hits.where("size(phrases) > 0"), spark_index), "row", "left")

    def there(k: int) -> Column:
        return F.coalesce(F.size(f"name{k}") > 0, F.lit(False))

    def verified(n: Notice) -> Column:
        """The share of a notice's rare words, if all its mandatory phrases are there."""
        share = F.array_max(F.transform(F.filter("notices", lambda x: x["label"] == n.label), lambda x: x["share"]))
        return F.when(reduce(Column.__and__, [F.array_contains("phrases", p) for p in n.mandatory]), share)

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.filter(F.array(*labels), lambda x: x.isNotNull()))), ",")

    named = [F.when(there(k), t.label) for k, t in enumerate(names)]
    longest = {t.family: max(len(x.phrase.split()) for x in names if x.family == t.family) for t in names}
    shown = [F.when(there(k), len(t.phrase.split()) / longest[t.family]).otherwise(0.0) for k, t in enumerate(names)]
    all_base = F.flatten(F.array(*[F.coalesce(f"name{k}", F.array().cast("array<int>")) for k in range(len(base))]))
    return found.withColumn("at", all_base).select(
        F.col("id").alias(id_column), "n_words", F.size("at").cast("long").alias("n_base"), F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"), joined(named[:len(base)]).alias("base_labels"),
        joined(named + [F.when(verified(n).isNotNull(), n.label) for n in notices]).alias("labels"),
        F.greatest(*shown, *[F.coalesce(verified(n), F.lit(0.0)) for n in notices], F.lit(0.0)).alias("score"))


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licence phrases in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
