"""Documents packed into training sequences of equal length, with similar documents next to each other.

Each text's tokens are counted in a hashed vector that random directions bring down to a
few coordinates.  A Hilbert curve through these coordinates gives one sort key that keeps
neighbours together.  Documents lie one behind another along the curve, and sequences are cut
from that line at equal distances, so that only the last one has places left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.bpe import Encoder, Vocabulary
from plantwatch.llm.stored import Workspace, free_name
from plantwatch.llm.words import members, mix, slices
from plantwatch.operators.ranking import global_positions

SEQUENCE_TOKENS = 4096
#: Token that closes every document.
END_TOKEN = 2
#: Size of the hashed vector, coordinates that it is brought down to, and bits of each coordinate in the key.
HASHED_SIZE, COORDINATES, BITS = 4096, 4, 12


def id_type(tokens: int) -> np.dtype:
    """The shortest type that holds every token id."""
    return np.dtype("<u2" if tokens <= 1 << 16 else "<u4")


def token_directions(tokens: int) -> np.ndarray:
    """What one occurrence of each token adds to the coordinates: the signed random direction of its place in the hashed vector."""
    h = mix(np.arange(1, tokens + 1, dtype=np.uint64))
    directions = np.random.default_rng(7).standard_normal((HASHED_SIZE, COORDINATES), np.float32)
    sign = np.where(h >> np.uint64(63) > 0, np.float32(1), np.float32(-1))
    return directions[(h % np.uint64(HASHED_SIZE)).astype(np.int64)] * sign[:, None]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whose whole numbers have ``bits`` bits.

    From the coarsest bit down, each row's cube is turned so that the curve enters and leaves it
    where its neighbours do; the bits of all coordinates then read as a Gray code.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for c in range(len(x)):
            upper = (x[c] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[c]) & below)
            x[c] = x[c] ^ swap
            x[0] = x[0] ^ np.where(upper, below, swap)
    key, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for c in x:
            parity ^= c >> bit & 1
            key = key << 1 | parity
    return key


def _encoded(docs: DataFrame, vocabulary_path: str, text: str, names: dict[str, str]) -> DataFrame:
    """``docs`` with the closed token list of each text, as bytes, in place of the text, its length and its coordinates."""
    vocabulary = Vocabulary(vocabulary_path)
    width = id_type(len(vocabulary.tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, directions = Encoder(vocabulary), token_directions(len(vocabulary.tokens))
        for b in slices(batches, text):
            tokens, size = encoder.encode(b.column(text).to_pylist())
            ends = np.cumsum(size)
            tokens = np.insert(tokens.astype(width), ends, END_TOKEN)
            ends = np.concatenate(([0], ends + np.arange(1, len(size) + 1)))
            at = np.add.reduceat(directions[tokens], ends[:-1], axis=0) / (size + 1)[:, None]
            ids = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((ends * tokens.itemsize).astype(np.int32)), pa.py_buffer(tokens)])
            rest = [(n, c) for n, c in zip(b.schema.names, b.columns) if n != text]
            yield pa.RecordBatch.from_arrays(
                [*(c for _, c in rest), ids, pa.array(size + 1), *(pa.array(a) for a in at.T.astype(np.float64))],
                [*(n for n, _ in rest), names["ids"], names["doc_tokens"], *(names[f"x{k}"] for k in range(COORDINATES))])

    schema = docs.drop(text).withColumns({names["ids"]: F.lit(None).cast("binary"), names["doc_tokens"]: F.lit(0).cast("long")} |
                                         {names[f"x{k}"]: F.lit(0.0) for k in range(COORDINATES)}).schema
    return docs.mapInArrow(run, schema)


def _curve_places(coded: DataFrame, row: str, size: str, axes: list[str]) -> DataFrame:
    """``row, first``: how many tokens lie before each document along the curve."""
    measured = coded.agg(*[f(c) for c in axes for f in (F.avg, F.stddev_pop)]).first()
    middle, spread = np.array(measured[::2], float), np.array(measured[1::2], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.stack([b.column(c).to_numpy() for c in axes], axis=1)
            # about equally many documents fall into each cell of an axis
            even = 1 / (1 + np.exp(-1.7 * (at - middle) / np.where(spread > 0, spread, 1)))
            cells = np.minimum((even * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([b.column(row), b.column(size), pa.array(hilbert_keys(cells, BITS))], ["row", "size", "key"])

    keyed = coded.select(row, size, *axes).mapInArrow(run, "row long, size long, key long")
    placed = global_positions(keyed, ["key", "row"], running_sum="size", sum_out="after")
    return placed.select(F.col("row").alias(row), (F.col("after") - F.col("size")).alias("first"))


def pack_documents(docs: DataFrame, vocabulary_path: str, text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """Encode all texts and pack them into sequences of ``sequence_tokens``, cut wherever a sequence is full.

    One row per piece: the columns of ``docs`` but for the text, then ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, unless left out,
    the ``ids`` themselves.  Every document ends with ``END_TOKEN``, so null and empty texts
    give one token.  Repeated rows are packed as often as they occur, next to each other.
    Where ``docs`` has a column of such a name, the new one gets underscores.  An empty table
    gives no rows.  Only the last sequence has fewer than ``sequence_tokens`` tokens.
    """
    work = Workspace(docs.sparkSession, "packing")
    wanted = ["row", "first", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", *(f"x{k}" for k in range(COORDINATES))]
    names = {n: free_name(docs, n) for n in wanted}
    row, axes = names["row"], [names[f"x{k}"] for k in range(COORDINATES)]
    width = id_type(len(Vocabulary(vocabulary_path).tokens))
    coded = work.store(_encoded(docs, vocabulary_path, text_column, names).withColumn(row, F.monotonically_increasing_id()), "coded")
    places = _curve_places(coded, row, names["doc_tokens"], axes).withColumnRenamed("first", names["first"])
    kept = [c for c in docs.columns if c != text_column]
    out = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            column = b.column(names["ids"])
            at = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + b.num_rows + 1]
            ids = np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]].view(width).astype("<u4")
            first, size = (b.column(names[c]).to_numpy() for c in ("first", "doc_tokens"))
            number = first // sequence_tokens
            sequence, doc = members(number, (first + size - 1) // sequence_tokens - number + 1)
            start = np.maximum(sequence * sequence_tokens - first[doc], 0)
            end = np.minimum((sequence + 1) * sequence_tokens - first[doc], size[doc])
            begin = (np.cumsum(size) - size)[doc] + start
            check = [zlib.crc32(ids[i:j]) for i, j in zip(begin.tolist(), (begin + end - start).tolist())]
            columns = [*b.select(kept).take(pa.array(doc)).columns,
                       *map(pa.array, (start, end - start, np.array(check, np.int64), size[doc], sequence, (first[doc] + start) % sequence_tokens))]
            if with_ids:
                # pieces of a document follow each other, so their ids lie as they did
                ends = np.append(begin, len(ids)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *(names[c] for c in out), *([names["ids"]] if with_ids else [])])

    new = {names[c]: F.lit(0).cast("long") for c in out} | ({names["ids"]: F.lit(None).cast("array<int>")} if with_ids else {})
    schema = docs.select(kept).withColumns(new).schema
    return coded.join(places, row).select(*kept, names["ids"], names["first"], names["doc_tokens"]).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every piece of every document in ``sf_dir`` lies in the packed sequences."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, path, with_ids=False)
