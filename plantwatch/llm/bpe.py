"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The words that a slice of texts adds are encoded together: the symbols of all of
them lie in one flat array, every neighbouring pair is looked up by binary search
in the sorted pair keys of the vocabulary, and each round merges the lowest-rank
pair of every word.  Texts are then put together from their words' tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Replace, Sequence
from tokenizers.pre_tokenizers import Split

from plantwatch.llm.stored import free_name
from plantwatch.llm.words import slices

#: Strings whose tokens a task remembers before it starts anew.
REMEMBERED_STRINGS = 500_000
_NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merges and tokens of a tokenizer file with word ends, lower case and byte-level symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is no lower-case byte-pair vocabulary with word ends")
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        self.tokens = [""] * (1 + max(chain(ids.values(), self.special.values())))
        for token, i in chain(ids.items(), self.special.items()):
            self.tokens[i] = token
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_symbols()])
        self.last = np.array([ids[c + end] for c in byte_symbols()])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        key = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks, self.merged = key[order], order, pairs[:, 2]
        # a merge whose product takes part in an earlier merge must happen one place at a time
        soonest = np.full(len(self.tokens), _NONE)
        np.minimum.at(soonest, pairs[:, 0], np.arange(len(pairs)))
        np.minimum.at(soonest, pairs[:, 1], np.arange(len(pairs)))
        self.singly = soonest[self.merged] < np.arange(len(pairs))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and the number of tokens of each; no word is empty."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        symbol, word = self.inner[data], np.repeat(np.arange(len(raw)), length)
        ends = np.cumsum(length) - 1
        symbol[ends] = self.last[data[ends]]
        done_symbol, done_word = [], []
        rank = np.full(len(symbol), _NONE)
        stale = np.arange(len(symbol))
        while len(symbol):
            # only pairs next to the last merges have changed
            left = stale[stale < len(symbol) - 1]
            key = symbol[left] << 32 | symbol[left + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank[stale] = _NONE
            rank[left] = np.where((self.keys[at] == key) & (word[left + 1] == word[left]), self.ranks[at], _NONE)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(word)))
            each = np.repeat(lowest, size)
            final = each == _NONE
            done_symbol.append(symbol[final])
            done_word.append(word[final])
            hit = np.flatnonzero((rank == each) & ~final)
            if not len(hit):
                break
            # of overlapping places, and of those that must go singly, the leftmost come first
            fresh = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            take = (np.arange(len(hit)) - run) % 2 == 0
            leftmost = np.concatenate(([True], word[hit[1:]] != word[hit[:-1]]))
            hit = hit[take & (leftmost | ~self.singly[rank[hit]])]
            symbol[hit] = self.merged[rank[hit]]
            keep = ~final
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[hit] = changed[np.maximum(hit - 1, 0)] = True
            symbol, word, rank, stale = symbol[keep], word[keep], rank[keep], np.flatnonzero(changed[keep])
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(raw))


def _gathered(tokens: np.ndarray, sizes: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token runs numbered by ``used``, one after another, and their sizes."""
    size = sizes[used]
    start = (np.cumsum(sizes) - sizes)[used]
    return tokens[np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))], size


class Encoder:
    """Encodes slices of texts, remembering the strings between spaces that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._known_letters = regex.compile(vocabulary.pattern + r"|\n").findall
        self._clean = Sequence([NFC(), Replace(Regex(r"\s+"), " "), Lowercase()]).normalize_str
        self._any_letters = Split(Regex(vocabulary.pattern), "removed", invert=True).pre_tokenize_str
        self._special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")").split if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self._known, self._tokens, self._sizes = {"": 0}, np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _split_plain(self, strings: list[str]) -> tuple[list[str], np.ndarray]:
        """Words of strings of Latin, Greek and Cyrillic letters, which are the same in every version of Unicode.

        All strings are split in one pass; the line feeds between them tell which string a word is from.
        """
        text = unicodedata.normalize("NFC", "\n".join(strings)).replace("Σ", "σ").lower()
        found = self._known_letters(text)
        ends = np.fromiter(map("\n".__eq__, found), bool, len(found))
        return [w for w in found if w != "\n"], np.cumsum(ends)[~ends]

    def _learn(self, strings: list[str]) -> None:
        plain, others = [], []
        for string in strings:
            (plain if max(string) < "\u0530" and "<" not in string else others).append(string)
        words, first_owners = self._split_plain(plain)
        strings, owner, places, fixed = plain + others, [], [], []
        for k, string in enumerate(others, len(plain)):
            for odd, part in enumerate(self._special(string) if self._special and "<" in string else [string]):
                if odd % 2:
                    fixed.append(self.vocabulary.special[part])
                    places.append(len(words))
                    found = ["!"]  # holds the place of the special token
                else:
                    found = [w for w, _ in self._any_letters(self._clean(part))] if part else []
                words += found
                owner += [k] * len(found)
        owner = np.concatenate((first_owners, np.array(owner, np.int64)))
        distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
        tokens, size = self.vocabulary.encode_words(list(distinct)) if words else (self._tokens[:0], self._sizes[:0])
        tokens, size = _gathered(tokens, size, np.fromiter(map(distinct.__getitem__, words), np.int64, len(words)))
        if places:
            tokens[(np.cumsum(size) - size)[places]] = fixed
        self._known.update(zip(strings, range(len(self._known), len(self._known) + len(strings))))
        self._tokens = np.concatenate((self._tokens, tokens))
        total = np.bincount(owner, size, len(strings)).astype(np.int64)
        self._sizes = np.concatenate((self._sizes, total))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and the number of tokens of each."""
        if len(self._known) > REMEMBERED_STRINGS:
            self._forget()
        # no word holds white space, so texts can be cut there before anything else
        strings = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        if fresh := set().union(*strings) - self._known.keys():
            self._learn(list(fresh))
        count = np.fromiter(map(len, strings), np.int64, len(strings))
        used = np.fromiter(map(self._known.__getitem__, chain.from_iterable(strings)), np.int64, int(count.sum()))
        tokens, size = _gathered(self._tokens, self._sizes, used)
        ends = np.concatenate(([0], np.cumsum(size)))
        return tokens, np.diff(ends[np.concatenate(([0], np.cumsum(count)))])


def encode_texts(docs: DataFrame, vocabulary_path: str, text_column: str = "text", into: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text as an ``array<int>`` column, in one pass without a shuffle.

    Equals what the tokenizers library gives for the same file without added start
    and end tokens; their strings inside a text count as these tokens.  Null and empty
    texts have no tokens.  All columns of ``docs`` stay, repeated rows too; if ``into`` is
    taken, underscores are added to its name.
    """
    vocabulary, into = Vocabulary(vocabulary_path), free_name(docs, into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for b in slices(batches, text_column):
            tokens, size = encoder.encode(b.column(text_column).to_pylist())
            ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*b.columns, lists], [*b.schema.names, into])

    return docs.mapInArrow(run, docs.withColumn(into, F.lit(None).cast("array<int>")).schema)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, tokens_column: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the text of each token list: its tokens, joined by spaces as the file names no decoder.

    A null list gives null, an empty one the empty text.
    """
    names, into = Vocabulary(vocabulary_path).tokens, free_name(encoded, into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                b = batch.slice(k, 256)
                texts = [None if x is None else " ".join(map(names.__getitem__, x)) for x in
                         (v.values.to_numpy(zero_copy_only=False).tolist() if v.is_valid else None for v in b.column(tokens_column))]
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], [*b.schema.names, into])

    return encoded.mapInArrow(run, encoded.withColumn(into, F.lit(None).cast("string")).schema)


def token_digests(spark, sf_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of both results."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, path).drop("text"), path)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
