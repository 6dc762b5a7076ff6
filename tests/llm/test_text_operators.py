"""Text operators against brute force, round trips and the tokenizers library, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantwatch.llm import (bpe, chat_format, license_scan, line_quality, main_text, near_vectors, pseudonyms, similar_texts,
                            source_mix, suffix_tree)
from plantwatch.llm.stored import Workspace, connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented documents: unrelated ones, exact and near copies, a shared passage, and odd ones."""
    out: dict[int, str | None] = {i: " ".join(prose(i, 40 + 10 * i)) for i in range(12)}
    for i in range(12, 30):
        words = prose(3, 70)
        words[i * 3 % 70] = f"changed{i}"
        out[i] = " ".join(words)
    out |= {30: out[5], 31: out[5], 32: (out[6] or "").upper(), 33: None, 34: "", 35: " \n\t", 36: "one two", 37: "One  Two", 38: "one",
            39: " ".join(prose(99, 30)) + " " + (out[7] or ""), 40: "x" * 50_000, 41: " ".join(prose(7, 5_000))}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", len(t or ""), i) for i, t in texts.items()]
    # columns named like the operators' own ones must not get in the way
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, node long")


def groups(items: dict[int, object], linked) -> dict[int, int]:
    parent = {i: i for i in items}

    def top(i: int) -> int:
        return i if parent[i] == i else top(parent[i])

    ids = sorted(items)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if linked(items[a], items[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_just_match_share_a_needed_key(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 19, 40, 63, 100, 250, 900, 4_000] * 8:
        union = rng.integers(1, 2**63, size, dtype=np.uint64)
        common = -(-percent * size // 100)
        mine = common + int(rng.integers(0, size - common + 1))
        a, b = np.sort(union[:mine]), np.sort(np.concatenate((union[:common], union[mine:])))
        keys = similar_texts.part_keys(np.repeat([0, 1], [len(a), len(b)]), np.concatenate((a, b)), np.array([len(a), len(b)]), percent)
        # any order of the keys will do, as long as it is the same for both
        order = np.argsort(keys.key * np.uint64(rng.integers(2**62) * 2 + 1))
        needed: list[set[int]] = [set(), set()]
        seen: Counter = Counter()
        for row, group, key, need in zip(*(x[order].tolist() for x in keys)):
            if seen[row, group] < need:
                needed[row].add(key)
            seen[row, group] += 1
        assert needed[0] & needed[1], (size, len(a), len(b))


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_texts_match_brute_force(docs, texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    want = groups(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.group_similar_texts(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in texts}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_on_both_sides_of_a_band_share_a_key_when_described_apart(percent):
    for size in similar_texts.size_bands(percent, 5_000)[0].tolist():
        grams = np.sort(np.random.default_rng(size).integers(1, 2**63, size, dtype=np.uint64))
        if 100 * (size - 1) >= percent * size:
            one, other = (set(similar_texts.part_keys(np.zeros(len(g), int), g, np.array([len(g)]), percent).key.tolist()) for g in (grams[1:], grams))
            assert one & other, size


def test_blocks_cut_into_pieces_lose_no_link(docs):
    whole = similar_texts.group_similar_texts(docs, words=3, percent=90).collect()
    cut = similar_texts.group_similar_texts(docs, words=3, percent=90, block_ngrams=200).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, cut))


def test_one_document_of_each_group_stays(spark, docs):
    odd = docs.unionAll(docs.where("doc_id = 5")).unionAll(spark.createDataFrame([(None, "no id", None, None, None)], docs.schema))
    kept = [r["doc_id"] for r in similar_texts.keep_one_per_group(odd).collect()]
    assert kept.count(5) == 2 and len(kept) == len(set(kept)) + 1 and None in kept
    assert {0, 5, 33, 34, 35, 36} <= set(kept) and not {30, 31, 32, 37} & set(kept)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).selectExpr("id AS a", "id - 1 AS b").unionAll(spark.sql("SELECT 900L AS a, 900L AS b"))
    found = {r["node"]: r["component"] for r in connected_components(Workspace(spark, "test"), chain, "c").collect()}
    assert found == {i: 0 for i in range(400)} | {900: 900}


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(5)
    rows, base = [], r.normal(size=(60, 16))
    for i in range(240):
        rows.append((i, (base[i % 60] + (i // 60) * 0.03 * r.normal(size=16)).tolist(), i % 2))
    rows += [(300, rows[0][1], 0), (301, [2 * x for x in rows[0][1]], 0), (302, None, 0), (303, [0.0] * 16, 0), (304, [math.nan] + [1.0] * 15, 0),
             (305, rows[0][1], None), (306, [], 0), (307, rows[0][1][:8], 0), (308, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {x["vec_id"]: tuple(x)[1:] for x in near_vectors.group_near_vectors(table, leaf_rows=16).collect()}
    usable = {i: (lab, np.array(v) / np.linalg.norm(v)) for i, v, lab in rows if v and lab is not None and np.isfinite(v).all() and any(v)}

    def linked(a, b) -> bool:
        return a[0] == b[0] and len(a[1]) == len(b[1]) and float(a[1] @ b[1]) >= 0.98

    component = groups(usable, linked)
    for i, _, _ in rows:
        links = sum(linked(usable[i], v) for j, v in usable.items() if j != i) if i in usable else 0
        assert got[i] == (links, component.get(i, i), component.get(i, i) == i)


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(2)
    odd = ["".join(chr(r.choice((r.randrange(1, 0x500), r.randrange(0x500, 0xD7FF), r.randrange(0x1F000, 0x1FFFF)))) for _ in range(80)) for _ in range(50)]
    odd += ["ΑΣ ΣΑΣ İs it's DON'T", "a<|endoftext|>b <|startoftext|>", "ab" * 2000, "\x1cx\x85y z", None, ""]
    table = docs.select("text").unionAll(spark.createDataFrame([(x,) for x in odd], "text string"))
    library = Tokenizer.from_file(path)
    library.no_truncation()
    for row in bpe.decode_tokens(bpe.encode_texts(table, path), path).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["tokens"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_quality_counts_match_brute_force(spark, docs):
    long_run = " ".join(prose(1, 9))
    extra = ["\n".join(["same line here"] * 4 + ["", " ", "other"]), f"{long_run}\n{long_run} | # <b>", "ä ö\r\nü"]
    table = docs.select("text").unionAll(spark.createDataFrame([(x,) for x in extra], "text string"))
    field = line_quality.Field(line_quality.PRIOR, line_quality.PRIOR_STAY)
    for row in line_quality.judge_documents(table, field).collect():
        text, q = row["text"] or "", row["quality"]
        words = WORD.findall(text)
        seen, again = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        assert tuple(q)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert q["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (q["kept"] and q["base_failed"])


def test_lines_are_decoded_to_the_best_sequence():
    r = np.random.default_rng(1)
    gain, doc, stay = r.normal(size=12) * 2, np.repeat([0, 1, 2], [7, 4, 1]), np.array([0.7, 1.1])

    def value(labels: tuple[int, ...], g: np.ndarray) -> float:
        return float(g @ labels) + sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b)

    best = []
    for d in range(3):
        g = gain[doc == d]
        best += max((tuple(n >> k & 1 for k in range(len(g))) for n in range(1 << len(g))), key=lambda y: value(y, g))
    assert line_quality.decode(gain, doc, stay).tolist() == best


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    even = labels.where("doc_id % 2 = 0")
    judged = line_quality.judge_documents(docs, line_quality.fit_line_field(docs, even), into="verdict").where("NOT verdict.base_failed")
    found = [tuple(r) for r in judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("verdict.kept", "quality").collect()]
    assert sum(kept == bool(good) for kept, good in found) >= 0.95 * len(found)


def test_suffix_tree_base_score_and_gain(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.unionAll(spark.createDataFrame([(-1, None), (-2, ""), (-3, "New\x01 wordé")], docs.schema))
    rows = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {r["doc_id"]: WORD.findall((r["text"] or "").translate(LOWER)) + ["\n"] for r in docs.collect()}
    count = Counter(w for i, t in tokens.items() if not rows[i]["held_out"] for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == total
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(t), sum(count[w] > 0 for w in t))
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_sequences_are_shuffled_as_lists(spark, monkeypatch):
    # one row per sequence takes several times the disk
    docs = spark.createDataFrame([(i, " ".join(prose(i % 9, 80))) for i in range(40)], "doc_id long, text string")
    plans, store = {}, Workspace.store
    monkeypatch.setattr(Workspace, "store", lambda self, df, name: (plans.setdefault(name, df._jdf.queryExecution().optimizedPlan().toString()), store(self, df, name))[1])
    suffix_tree.score_texts(docs, F.col("doc_id") % 5 == 0)
    assert "FlatMapGroupsInArrow" in plans["pairs-1"] and "Aggregate" not in plans["pairs-1"]
    for k in range(suffix_tree.PARTS):
        assert "FlatMapCoGroupsInArrow" in plans[f"far-{k}"] and "Generate" not in plans[f"far-{k}"] and "Aggregate" not in plans[f"far-{k}"]


def test_most_frequent_sequences_are_picked_by_count(spark):
    values = spark.range(4000).selectExpr("xxhash64(id) AS gram", "id % 4 AS n")
    got = {r["n"]: r["count"] for r in suffix_tree.most_frequent(values, 1500).groupBy("n").count().collect()}
    assert got[3] == 1000 and 400 < got[2] < 600 and set(got) == {2, 3}
    assert suffix_tree.most_frequent(values, 4000).count() == 4000


def test_suffix_tree_scores_match_brute_force(spark):
    # rare words in a fixed order, which only contexts of two and more real words tell apart
    r = random.Random(4)
    phrases = ["red fox ran home", "old fox ran away", "red cat sat home", "tall man ran home"]
    texts = [" ".join([*prose(i, 300), *r.choices(phrases, k=3), *prose(i + 500, 3)]) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokens = {i: ["<s>", *t.split(), "</s>"] for i, t in enumerate(texts)}
    count = Counter(tuple(t[k:k + m]) for i, t in tokens.items() if i % 4 for m in range(1, 6) for k in range(len(t) - m + 1))
    words = {g[0]: n for g, n in count.items() if len(g) == 1 and g != ("<s>",)}
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    following = defaultdict(dict)
    for g, n in count.items():
        if len(g) > 1:
            following[g[:-1]][g[-1]] = n
    kept = {}

    def chance(context: tuple, word: str) -> float:
        while context and context not in kept:
            context = context[1:]
        if not context:
            return (words.get(word, 0) + 0.1) / total
        n, left = following[context].get(word, 1), kept[context]
        return (n - 1 + left * chance(context[1:], word)) / count[context]

    for context in sorted(following, key=len):
        again = {w: n for w, n in following[context].items() if n > 1}
        if count[context] >= suffix_tree.LEAST_COUNT and again:
            kept[context] = count[context] - sum(n - 1 for n in again.values())
            saved = sum(n * math.log(chance(context, w) / chance(context[1:], w)) for w, n in again.items())
            if saved + (count[context] - sum(again.values())) * math.log(kept[context] / count[context]) <= len(again):
                del kept[context]
    assert {("fox", "ran"), ("red", "fox")} & set(kept) and max(map(len, kept)) > 2
    for row in suffix_tree.score_texts(table, F.col("doc_id") % 4 == 0, depth=4).collect():
        t = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(chance(tuple(t[max(0, k - 4):k]), t[k])) for k in range(1, len(t))))


def test_rare_sequences_are_joined_in_parts(spark, monkeypatch):
    table = spark.createDataFrame([(i, " ".join(prose(i % 9, 80))) for i in range(40)], "doc_id long, text string")

    def scores() -> dict:
        return {r["doc_id"]: [r["n_known"], r["base_score"], r["score"]] for r in suffix_tree.score_texts(table, F.col("doc_id") % 4 == 0).collect()}

    stored, store = [], Workspace.store
    monkeypatch.setattr(Workspace, "store", lambda self, df, name: (stored.append(name), store(self, df, name))[1])
    near = scores()
    monkeypatch.setattr(suffix_tree, "NEAR", 0)
    stored.clear()
    far = scores()
    assert [n for n in stored if n.startswith("far-")] == [f"far-{k}" for k in range(suffix_tree.PARTS)]
    assert far.keys() == near.keys() and all(far[i] == pytest.approx(near[i]) for i in near)


def test_main_text_of_made_up_pages():
    page = ('<html><body><div id="header"><h1>Site</h1></div><ul class="menu"><li><a href="/a">a</a><li>b</ul><div class=post><h1>Title &eacute;</h1>'
            '<script>if (a < b) "</p>"</script><p>Long text with many words to read, really many.<p>Second <b>par</b>agraph &amp; more words.'
            '<div class="ad">Buy!</div><h2>Part</h2><ul><li>one<li>two</ul></div><div class="comments"><p>A very long reader comment that goes on</div>'
            "<aside>side</aside><form>f<input></form></body>")
    assert main_text.Page(page).main_text() == ("Title é Long text with many words to read, really many. Second paragraph & more words. Part one two")
    assert main_text.Page("plain text").main_text() == "plain text"
    assert main_text.Page("<b>" * 3000 + "deep").main_text() == "deep"
    assert main_text.Page("<script>x").main_text() == ""


@pytest.mark.parametrize("begin", ["<body>", "", "<p>", "<img src=a>"])
def test_head_without_an_end_tag(begin):
    page = f"<html><head><meta charset=utf-8><title>Site</title><style>p {{}}</style>\n{begin}The article begins.<p>It goes on.</html>"
    assert main_text.Page(page).main_text() == "The article begins. It goes on."


def test_pseudonyms_keep_format_links_and_everything_else(spark):
    # invented personal data
    rows = ["mail jo.99@mail5.example.com, twice jo.99@mail5.example.com", "card 4111 1111 1111 1111 not 4111111111111112", "ip 97.51.17.173. but 300.1.1.1",
            "tel +1 (743) 555-3824.", "born 2000-02-29, 31.12.1999 not 2024-13-01", "password=e3b3ed3cc8548923d6", None, "", "version 3.0 of 12 things"]
    got = [tuple(r) for r in pseudonyms.pseudonymize(spark.createDataFrame([(x,) for x in rows], "text string").coalesce(1), "key").collect()]
    assert [n for _, n in got] == [2, 1, 1, 1, 2, 1, 0, 0, 0]
    assert [t for t, n in got if not n] == [None, "", "version 3.0 of 12 things"]
    first, second = re.findall(r"\S+@\S+\.\w+", got[0][0])
    assert first == second != "jo.99@mail5.example.com"
    for (new, n), old in zip(got, rows):
        if n:
            assert new != old
            if "ip" not in old:
                assert re.sub(r"\d", "9", re.sub(r"[a-z]", "a", new)) == re.sub(r"\d", "9", re.sub(r"[a-z]", "a", old))
    assert "4111111111111112" in got[1][0] and "300.1.1.1" in got[2][0] and "2024-13-01" in got[4][0]


def test_pseudonyms_of_values_next_to_other_numbers(spark):
    # invented personal data; each value must change as it does alone, and its neighbour must stay or change on its own
    phone, foreign, card, address, date = "+1 (826) 555-4081", "+49 30 5554 4081", "4111 1111 1111 1111", "190.137.223.204", "2000-02-29"
    solid = card.replace(" ", "")
    rows = [[phone], [foreign], [card], [solid], [address], [date], [phone, address], [foreign, address], [phone, card], [foreign, card], [foreign, date],
            [phone, "12"], [solid, "123"], [card, "123"], ["123", solid], ["123", card], ["1234", card], [card, card]]
    table = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "i int, text string").coalesce(1)
    got = {r["i"]: (r["text"], r["n_pseudonyms"]) for r in pseudonyms.pseudonymize(table, "key").collect()}
    alone = {r[0]: got[i][0] for i, r in enumerate(rows) if len(r) == 1}
    assert all(old != new for old, new in alone.items())
    assert got == {i: (" ".join(alone.get(v, v) for v in r), sum(v in alone for v in r)) for i, r in enumerate(rows)}


def test_pseudonyms_are_permutations(spark):
    text = spark.range(10_000).selectExpr("lpad(id, 4, '0') AS v").selectExpr(pseudonyms.permuted_text("v", "k") + " AS p")
    number = spark.range(64 * 64).selectExpr(pseudonyms.permuted_number("id", 64, "k") + " AS p")
    assert text.distinct().count() == 10_000
    assert sorted(r["p"] for r in number.collect()) == list(range(64 * 64))


def test_mix_reaches_target_shares(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 10 = 0, 'small', if(id % 10 = 1, NULL, 'large')) AS source", "1 AS mix_rate")
    mixed = source_mix.mix_sources(docs, {"small": 1.0, "large": 1.0})
    assert mixed.columns == docs.columns
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(count) == {"small", "large"} and all(abs(n - 20_000) < 700 for n in count.values())
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, source_mix.mix_sources(docs, {"small": 1.0, "large": 1.0}).collect()))
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_license_phrases_match_brute_force(spark, docs):
    # made-up notices
    rows = ["Apache License, Version 2.0", "the GNU  General-Public License; gnu general public license version 3", "CC BY-NC 4.0 mit", "MIT license? mit LICENSE",
            ".mit license", "gnu public license", "éapache license", None, ""]
    table = docs.select("text").unionAll(spark.createDataFrame([(x,) for x in rows], "text string")).withColumn("doc_id", F.col("text"))
    base = {t.phrase: t.label for t in license_scan.BASE}
    for r in license_scan.scan_licenses(table).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["doc_id"] or "").translate(LOWER))
        places = [(k, label) for p, label in base.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        assert tuple(r)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) or not at
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_reply_trees(spark):
    # an invented exchange; conversation 2 runs in a circle, and message 9 answers one that is gone
    rows = [(1, 1, None, "user", "q [x]</s>", None), (1, 2, 1, "assistant", r"a\b", 0.5), (1, 3, 1, "assistant", "b", 0.9), (1, 4, 3, None, None, 0.1),
            (1, 9, 8, "assistant", "late", 2.0), (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0), (2, 3, 2, "user", "z", 1.0)]
    messages = spark.createDataFrame(rows, "conv int, node int, parent int, role string, text string, score double")
    back = {r["leaf"]: r for r in chat_format.read_conversations(chat_format.format_conversations(messages)).collect()}
    assert {k: [tuple(t) for t in r["turns"]] for k, r in back.items()} == {
        2: [("user", "q [x]</s>"), ("assistant", r"a\b")], 4: [("user", "q [x]</s>"), ("assistant", "b"), ("", "")], 9: [("assistant", "late")]}
    assert {k: r["learnt"] for k, r in back.items()} == {2: [r"a\b"], 4: ["b"], 9: ["late"]}
    assert [r["leaf"] for r in chat_format.format_conversations(messages, 1).collect()] == [9]


def test_plain_conversations_stay_whole(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"{c}<{t}") for c in range(5) for t in range(3 * c + 1)] + [(7, 0, "user", "same"), (7, 0, "user", "same"), (7, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = defaultdict(list)
    for r in chat_format.read_conversations(chat_format.format_conversations(chat_format.conversation_messages(table))).collect():
        got[r["conv"]] = [t["text"] for t in r["turns"]]
    assert got == {c: [f"{c}<{t}" for t in range(3 * c + 1)] for c in range(5)} | {7: ["", "same", "same"]}


def test_turns_without_a_conversation_id_stay(spark):
    # an invented exchange
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc"), (1, 0, "user", "d")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat_format.conversation_digests(table).collect()} == {None: (2, 2), 1: (1, 0)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (similar_texts.group_similar_texts(none), near_vectors.group_near_vectors(vectors), bpe.encode_texts(none, path), main_text.extract_main_text(pages),
                   suffix_tree.score_texts(none, F.lit(False)), line_quality.keep_good_documents(none, labels), pseudonyms.pseudonymize(none, "k"),
                   license_scan.scan_licenses(none), chat_format.conversation_digests(turns)):
        assert result.count() == 0
