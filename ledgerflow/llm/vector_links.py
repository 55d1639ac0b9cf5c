"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips and Hadamard transforms, three
times over). The axis it then lies closest to, with its direction, is its hash. Several such
hashes make up a bucket of one table. Each vector enters, per table, the buckets whose axes are
closest in total (multiprobe), and vectors of one label that meet in a bucket are compared
exactly.

Equal vectors are merged first and weigh as many as they are. A bucket of any size is dealt
into chunks, and each pair of chunks is compared on its own, so a crowded bucket spreads over
many tasks. No pair leaves a task: only counts of links and one link per vector do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import vectors
from ledgerflow.llm.common import ship_by_value
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.vectors import finite, longest, matrix, padded

TABLES = 4
HASHES = 3  # rotations that make up a bucket
PROBES = 8  # buckets per vector and table
CHUNK = 512  # vectors of a bucket compared with each other at once, on average
SHARD = 8192  # vectors sent to Python together, on average
SLICE = 2048  # vectors rotated at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width must be a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
        x = x.reshape(len(x), n)
    return x / np.sqrt(n)


def closest_axes(x: np.ndarray, signs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per rotated row its ``n`` closest axes, and how much farther each is than the first."""
    for flips in signs:
        x = hadamard(x * flips)
    size = np.abs(x)
    axes = np.argsort(-size, axis=1, kind="stable")[:, :n]
    size = np.take_along_axis(size, axes, 1)
    return 2 * axes + (np.take_along_axis(x, axes, 1) < 0), size[:, :1] - size


def buckets(x: np.ndarray, signs: np.ndarray, probes: int) -> np.ndarray:
    """The numbers of the ``probes`` buckets of each table that each row enters.

    ``signs`` has the shape (tables, hashes, 3, width). Numbers of different tables differ.
    """
    found = []
    for number, table in enumerate(signs):
        codes, far = np.full((len(x), 1), number), np.zeros((len(x), 1))
        for rotation in table:
            axes, more = closest_axes(x, rotation, probes)
            codes = (codes[:, :, None] * 2 * x.shape[1] + axes[:, None]).reshape(len(x), -1)
            far = (far[:, :, None] + more[:, None]).reshape(len(x), -1)
            best = np.argsort(far, axis=1, kind="stable")[:, :probes]
            codes, far = np.take_along_axis(codes, best, 1), np.take_along_axis(far, best, 1)
        found.append(codes)
    return np.concatenate(found, axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def met_before(keys: np.ndarray, bucket: int) -> np.ndarray:
    """Which pairs of rows share a bucket numbered below ``bucket``."""
    values, at = np.unique(keys, return_inverse=True)
    member = np.zeros((len(keys), len(values)), dtype=np.float32)
    member[np.arange(len(keys))[:, None], at.reshape(keys.shape)] = 1
    member = member[:, (values < bucket) & (member.sum(axis=0) > 1)]
    return member @ member.T > 0


def least_reachable(near: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over links."""
    root = np.arange(len(near))
    while True:
        lower = np.minimum(root, np.where(near, root, len(near)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _signatures(nodes: DataFrame, width: int, signs: np.ndarray, probes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                keys = buckets(unit(matrix(part["vector"], width)), signs, probes)
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.array(list(keys), pa.list_(pa.int64()))], ["node", "keys"])

    return nodes.select("node", "vector").mapInArrow(run, "node long, keys array<long>")


def _blocks(signatures: DataFrame) -> DataFrame:
    """(bucket, low, high, chunk, node): pairs of chunks of each bucket with several vectors."""
    entries = signatures.select("node", "label", F.explode("keys").alias("bucket"))
    crowded = entries.groupBy("label", "bucket").agg(F.count("*").alias("n")).filter("n > 1").select(
        "label", "bucket", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    dealt = entries.join(crowded, ["label", "bucket"]).withColumn(
        "chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "label", "bucket", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        "chunk", "node")


def _found_links(blocks: DataFrame, nodes: DataFrame, width: int, cosine: float) -> DataFrame:
    """(node, root, links): each pair counts in the first bucket that its vectors share."""
    shards = blocks.count() // SHARD + 1
    place = ["label", "bucket", "low", "high"]
    rows = blocks.join(nodes.select("node", "vector", "copies", "keys"), "node").withColumn(
        "shard", F.pmod(F.xxhash64(*place), F.lit(shards)))

    def run(table: pa.Table) -> pa.Table:
        x = unit(matrix(table["vector"].combine_chunks(), width))
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        node, copies, chunk, low, high, bucket = (
            table[c].to_numpy() for c in ("node", "copies", "chunk", "low", "high", "bucket"))
        frame = table.select(place).to_pandas()
        found = [(node[:0], node[:0], node[:0])]
        for at in frame.groupby(place, sort=False).indices.values():
            near = x[at] @ x[at].T >= cosine
            np.fill_diagonal(near, False)
            if low[at[0]] != high[at[0]]:
                near &= chunk[at][:, None] != chunk[at]
            linked = near.any(axis=1)
            if not linked.any():
                continue
            at, near = at[linked], near[np.ix_(linked, linked)]
            near &= ~met_before(keys[at], bucket[at[0]])
            found.append((node[at], node[at][least_reachable(near)], near @ copies[at]))
        return pa.table(dict(zip(("node", "root", "links"), map(np.concatenate, zip(*found)), strict=True)))

    return rows.groupBy("shard").applyInArrow(run, "node long, root long, links long")


def linked_vectors(rows: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", tables: int = TABLES,
                   hashes: int = HASHES, probes: int = PROBES, seed: int = 42) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of one label are linked when they meet in a bucket and their cosine is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the smallest id that it
    reaches over links, itself included, and ``kept`` tells whether that is its own. With the
    default settings a pair at a cosine of 0.93 in 64 dimensions is missed about once in 1,000.

    Links need an id, a label and a vector of finite components that aren't all zero; any other
    row stands alone with no links, and is kept. Shorter vectors are read as if zeros followed.
    Repeated rows count as vectors of their own. An empty table gives no rows.
    """
    ship_by_value(vectors.__name__, __name__)
    rows = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                       F.col(vector_col).alias("vector"))
    whole = finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull(),
                                            F.col("vector")))
    usable = rows.filter("vector IS NOT NULL")
    width = 1 << max(0, longest(usable, "vector") - 1).bit_length()
    merged = usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("node"), "label", "vector", "least_id", "copies").checkpoint()

    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, hashes, 3, width))
    wide = merged.withColumn("vector", padded(F.col("vector"), width))
    nodes = wide.join(_signatures(wide, width, signs, probes), "node").checkpoint()
    found = _found_links(_blocks(nodes).checkpoint(), nodes, width, cosine).checkpoint()

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = merged.join(counts, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(groups, "root").select(
        F.col("label").alias("class_label"), F.col("vector").alias("class_vector"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    same = (F.col("label") == F.col("class_label")) & (F.col("vector") == F.col("class_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
