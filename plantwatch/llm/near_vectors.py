"""Near-duplicate embeddings through a forest of random-projection trees.

Each tree splits the vectors again and again along random directions, at the
median of a sample.  Vectors close to a split go to both sides, so a pair of
near-duplicates is parted only if its distance along the random direction is
unusually large; with several trees, a pair parted in all of them is a matter of
one in many millions.  Only vectors in the same leaf are compared, in double
precision, and linked pairs are counted and united without ever being written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.stored import Workspace, connected_components

#: Vectors that fix the split points; the trees then take in every vector.
SAMPLE_ROWS = 20_000
#: A split point rests on at least so many sampled vectors; below that, on the whole sample.
_LEAST_SAMPLE = 16
#: Leaves with more vectors than this are compared piece by piece.
PIECE_ROWS = 2_048


def directions(dim: int, trees: int, depth: int) -> np.ndarray:
    """Random unit vectors, one for each tree and level, the same wherever they are drawn."""
    r = np.random.default_rng([dim, trees, depth]).normal(size=(dim, trees * depth))
    return r / np.maximum(np.linalg.norm(r, axis=0), 1e-12)


class Forest:
    """Split points by vector length, tree, level and node; ``leaves`` routes vectors with overlap."""

    def __init__(self, sample: dict[int, np.ndarray], trees: int, depth: int, cosine: float, overlap: float):
        self.trees, self.depth = trees, depth
        self.reach = overlap * np.sqrt(max(0.0, 2 - 2 * cosine))
        self.splits = {dim: self._fit(x @ directions(dim, trees, depth)) for dim, x in sample.items() if depth}

    def _fit(self, along: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
        out = []
        for tree in range(self.trees):
            node = np.ones(len(along), np.int64)
            for level in range(self.depth):
                p = along[:, tree * self.depth + level]
                whole = float(np.median(p))
                order = np.argsort(node, kind="stable")
                ids, first, count = np.unique(node[order], return_index=True, return_counts=True)
                known = [(i, np.median(p[order[f:f + c]])) for i, f, c in zip(ids, first, count) if c >= _LEAST_SAMPLE]
                nodes, points = (np.array(x) for x in zip(*known)) if known else (np.zeros(0, np.int64), np.zeros(0))
                out.append((nodes, points, whole))
                node = 2 * node + (p >= self._point(out[-1], node))
        return out

    @staticmethod
    def _point(split: tuple[np.ndarray, np.ndarray, float], node: np.ndarray) -> np.ndarray:
        nodes, points, whole = split
        if not len(nodes):
            return np.full(len(node), whole)
        at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
        return np.where(nodes[at] == node, points[at], whole)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs of unit vectors of one length, sorted by both."""
        n, dim = x.shape
        along = x @ directions(dim, self.trees, self.depth)
        margin = self.reach / np.sqrt(dim)
        rows, leaves = [], []
        for tree in range(self.trees):
            row, node = np.arange(n), np.ones(n, np.int64)
            for level in range(self.depth):
                p = along[row, tree * self.depth + level]
                split = self.splits[dim][tree * self.depth + level] if dim in self.splits else (np.zeros(0), np.zeros(0), 0.0)
                point = self._point(split, node)
                left, right = p < point + margin, p >= point - margin
                row = np.concatenate((row[left], row[right]))
                node = np.concatenate((2 * node[left], 2 * node[right] + 1))
            rows.append(row)
            leaves.append(node * self.trees + tree)
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of very large and very small numbers finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _routed(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = b.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(lengths):
                part = b.filter(pa.array(lengths == dim))
                row, leaf = forest.leaves(_matrix(part.column("embedding"), int(dim)))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "leaves"])
    return run


def _compared(cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        leaf, i, j = (key[k].as_py() for k in (2, 3, 4))
        table = table.combine_chunks()
        n = len(table)
        x = _matrix(table.column("embedding").combine_chunks(), key[1].as_py())
        copies, own = table.column("copies").to_numpy(), table.column("own").to_numpy()
        lists = table.column("leaves").combine_chunks()
        count = lists.value_lengths().to_numpy()
        paths = np.full((n, count.max()), -1)
        paths[np.arange(count.max()) < count[:, None]] = lists.flatten().to_numpy()
        links, group = np.zeros(n, np.int64), np.arange(n)
        for lo in range(0, n, 256):
            near = x[lo:lo + 256] @ x.T >= cosine
            near[np.arange(len(near)), np.arange(lo, lo + len(near))] = False
            if i != j:
                near &= own[lo:lo + 256, None] != own[None, :]
            a, b = np.nonzero(near)
            for k in np.unique(a):
                ids = np.unique(np.append(group[near[k]], group[lo + k]))
                if len(ids) > 1:
                    group[np.isin(group, ids)] = ids[0]
            # a pair that shares several leaves counts in the first of them
            for at in range(0, len(a), 65_536):
                p, q = a[at:at + 65_536] + lo, b[at:at + 65_536]
                earlier = np.zeros(len(p), bool)
                for column in paths.T:
                    mine = column[p]
                    earlier |= (mine >= 0) & (mine < leaf) & (paths[q] == mine[:, None]).any(1)
                links += np.bincount(p[~earlier], copies[q[~earlier]], n).astype(np.int64)
        linked = np.bincount(group, minlength=n)[group] > 1
        ids = table.column("id")
        return pa.table({"a": ids, "b": ids.take(pa.array(group)), "links": links}).filter(pa.array(linked))
    return run


def group_near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       label_column: str = "label", cosine: float = 0.98, trees: int = 6, leaf_rows: int = 512,
                       overlap: float = 1.0) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them over links.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether
    the row is the one of its group that stays).  Vectors are compared only if they
    have the same length and the same label.  A null label or id, and a vector that is
    null, empty, all zero or holds a null or non-finite number, links with nothing and
    is kept.  Rows with equal vectors are linked copies, repeated ids too.  Other
    columns are ignored.

    ``leaf_rows`` is the leaf size that the depth of the trees aims at, ``overlap``
    the width of the shared strip at a split, in standard deviations of the distance
    of a barely linked pair along a random direction.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "near-vectors")
    v = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("embedding"), F.col(label_column).alias("label"))
    id_type, label_type, vector_type = (v.schema[c].dataType.simpleString() for c in ("id", "label", "embedding"))
    bad = "x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')"
    usable = F.coalesce(F.expr(f"id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, {bad})"
                               " AND exists(embedding, x -> x <> 0)"), F.lit(False))
    v = v.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    # copies of one vector are compared once and counted by their number
    nodes = work.store(v.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies")), "nodes")

    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = max(0, ceil(log2(max(1, largest) / leaf_rows)))
    drawn: dict[int, list] = {}
    for row in nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("embedding").collect():
        drawn.setdefault(len(row[0]), []).append(row[0])
    sample = {dim: _matrix(pa.array(rows, pa.list_(pa.float64())), dim) for dim, rows in drawn.items()}
    forest = Forest(sample, trees, depth, cosine, overlap)

    routed = work.store(nodes.select("id", "label", "embedding", "copies").mapInArrow(
        _routed(forest), f"id {id_type}, label {label_type}, embedding {vector_type}, copies long, leaves array<long>"), "routed")
    placed = routed.withColumn("dim", F.size("embedding")).withColumn("leaf", F.explode("leaves"))
    pieces = (placed.groupBy("label", "dim", "leaf").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces")))
    pairs = (placed.join(pieces, ["label", "dim", "leaf"])
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("pieces")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    links = work.store(pairs.select("id", "label", "dim", "leaf", "i", "j", "embedding", "copies", "leaves", "own")
                       .groupBy("label", "dim", "leaf", "i", "j")
                       .applyInArrow(_compared(cosine), f"a {id_type}, b {id_type}, links long"), "links")
    groups = connected_components(work, links.select("a", "b"), "groups")

    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    named = (nodes.select("node", F.col("id").alias("a"), "copies").join(counts, "a", "left")
             .join(groups.withColumnRenamed("node", "a"), "a", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "a").alias("component")))
    component = F.coalesce("component", "id")
    return v.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark, sf_dir: str) -> DataFrame:
    """Links and groups among all stored embeddings."""
    return group_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
