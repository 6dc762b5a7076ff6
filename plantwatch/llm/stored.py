"""Intermediate tables in the session's shared folder, and connected components over them."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a local master may leave it unset and gets a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="plantwatch-"))
    return context.getCheckpointDir()


class Workspace:
    """Tables of one run under the shared folder.

    A stored table cuts lineage: work after it survives the loss of any executor
    without repeating what came before.  ``drop`` frees a table that no later
    step reads; it only ever removes what this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.root, name)
        df.write.parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = os.path.join(self.root, name)
        if path in self._written:
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._written.remove(path)

    def free_shuffles(self) -> None:
        """Free the disk of finished steps: Spark removes their shuffle files once the driver has collected their plans."""
        self.spark._jvm.System.gc()


def connected_components(work: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """Smallest node reachable from each node: ``(node, component)`` for all nodes of ``edges (a, b)``.

    Alternating large-star and small-star steps: each node links its larger, then
    its smaller neighbours to the smallest one it knows.  The number of edges
    never grows, chains shrink by half or more per round, and the loop ends when
    a round changes nothing.  Minima are combinable aggregates and the joins are
    ordinary ones, so a node with very many neighbours is split like any hot key.
    Self-links only make a node known; null ends are ignored.
    """
    def least(df: DataFrame) -> DataFrame:
        return df.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))

    def checksum(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = work.store(edges.where("a IS NOT NULL AND b IS NOT NULL")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    before, step = checksum(links), 0
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least(both), "a").where("b > a OR (b = a AND m = a)").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        small = large.join(least(large), "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").distinct()
        step += 1
        links = work.store(small, f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        after = checksum(links)
        if after == before:
            break
        before = after
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
