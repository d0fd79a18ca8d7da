"""Groups of near-equal vectors, found with a forest of random-projection trees.

Every tree splits the vectors level by level at the median of a random projection.  Vectors close
to a split go to both sides (spill), and each of many trees splits differently, so close vectors
almost surely meet in some leaf.  Within a leaf all vectors of one label are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, stored

SAMPLE = 20_000
ROWS_AT_ONCE = 512
PART_ROWS = 8192


class Forest:
    """Random-projection trees; all nodes of a level share its direction, each has its own threshold."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((trees, depth, sample.shape[1])) / np.sqrt(sample.shape[1])
        self.thresholds: list[list[np.ndarray]] = []
        self.spill = spill / np.sqrt(sample.shape[1])
        for directions in self.directions:
            levels, node = [], np.zeros(len(sample), np.int64)
            for level, direction in enumerate(directions):
                at = sample @ direction
                order = np.lexsort((at, node))
                ends = np.searchsorted(node[order], np.arange(2**level + 1))
                middle = np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)
                threshold = np.where(np.diff(ends) > 0, at[order][middle], 0.0)
                # A split through a cluster narrower than the spill would send most of it both ways: leave it whole.
                both = np.bincount(node, np.abs(at - threshold[node]) < self.spill, 2**level)
                levels.append(np.where(2 * both > np.diff(ends), np.inf, threshold))
                node = 2 * node + (at >= levels[-1][node])
            self.thresholds.append(levels)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaf numbers, unique over all trees, of every leaf that each vector goes to."""
        rows_out, leaves_out = [], []
        for tree, (directions, levels) in enumerate(zip(self.directions, self.thresholds, strict=True)):
            rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for direction, threshold in zip(directions, levels, strict=True):
                gap = (vectors @ direction)[rows] - threshold[node]
                left, right = gap < self.spill, gap >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows_out.append(rows)
            leaves_out.append(node + (tree << len(directions)))
        return np.concatenate(rows_out), np.concatenate(leaves_out)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of n nodes' components over the edges a - b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(cosine: float):
    """Within one leaf and label: each vector's number of links and the root of its component.

    Of a leaf in parts, this sees two parts and compares across them, or one part with itself.
    Two vectors can meet in several leaves; their link counts in the first one they share.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending")]).combine_chunks()
        n, leaf = len(table), table["leaf"][0].as_py()
        vectors = np.array(table["vector"].to_pylist(), float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        weights = table["copies"].to_numpy()
        earlier = [np.array([y for y in x if y < leaf], np.int64) for x in table["leaves"].to_pylist()]
        shared, member = np.unique(np.concatenate(earlier), return_inverse=True)
        places = np.zeros((n, len(shared)), np.float32)
        places[np.repeat(np.arange(n), [len(x) for x in earlier]), member] = 1
        links, roots, part = np.zeros(n, np.int64), np.arange(n), table["part"].to_numpy()
        across = table["low"][0].as_py() != table["high"][0].as_py()
        for start, end in pairwise([*range(0, n, ROWS_AT_ONCE), n]):
            close = vectors[start:end] @ vectors.T >= cosine
            close[np.arange(end - start), np.arange(start, end)] = False
            if across:
                close &= part[start:end, None] != part
            a, b = np.nonzero(close)
            roots = _roots(n, np.concatenate([np.arange(n), a + start]), np.concatenate([roots, b]))
            if len(a) and len(shared):
                close &= places[start:end] @ places.T == 0
            links[start:end] = close @ weights
        ids = table["id"].to_numpy()
        return pa.table({"id": ids, "links": links, "root": ids[roots]})
    return compare


def _in_parts(placed: DataFrame, part_rows: int) -> DataFrame:
    """Rows for every pair of parts of their leaf; most leaves have one part."""
    sizes = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / F.lit(part_rows)).alias("parts"))
    return (placed.join(sizes, ["label", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))


def group_similar_vectors(vectors: DataFrame, cosine: float = 0.93, trees: int = 12, leaf_rows: int = 1000,
                          spill: float = 0.12, part_rows: int = PART_ROWS) -> DataFrame:
    """Connected groups of vectors with the same label and a cosine of at least ``cosine``.

    ``vectors`` holds (vec_id, embedding, label); other columns are ignored.  The trees are fitted on at most 20,000
    sampled vectors and then hold every vector.  Their depth grows with the table, so that a leaf has about
    ``leaf_rows`` vectors.  A dense cluster stays in one leaf, which is compared in parts of ``part_rows``.  No pair below ``cosine`` is linked; a pair above it is missed only if all trees part it.

    Returns one row per input row: (vec_id, n_links, component_id, kept).  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id that links lead to, ``kept`` marks the vector with that id.
    Vectors that are null, zero, or hold null or non-finite components, and those without a label, link with nothing.
    Vectors of different lengths never link.  Equal vectors are one node with a weight, so that a group of copies
    costs one comparison.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = ("label is not null and size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
              " and exists(vector, x -> x <> 0)")
    rows = rows.withColumn("content", F.expr(f"if({usable}, xxhash64(transform(vector, x -> x + 0.0)), null)"))
    nodes = stored(rows.filter("content is not null").groupBy("label", "content", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), spark)
    links = None
    for width, count in nodes.groupBy(F.size("vector")).count().orderBy(F.size("vector")).collect():
        same = nodes.filter(F.size("vector") == width)
        sample = np.array(same.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist())
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        forest = spark.sparkContext.broadcast(Forest(sample, trees, max(0, int(np.ceil(np.log2(count / leaf_rows)))), spill))

        def to_leaves(batches: Iterator[pa.RecordBatch], forest=forest) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = np.array(batch["vector"].to_pylist(), float)
                if len(values):
                    found, leaves = forest.value.leaves(values / np.linalg.norm(values, axis=1, keepdims=True))
                    order = np.lexsort((leaves, found))
                    own = np.split(leaves[order], np.searchsorted(found[order], np.arange(1, len(values))))
                    yield pa.RecordBatch.from_arrays([batch["label"], batch["id"], batch["copies"], batch["vector"], pa.array(own, pa.list_(pa.int64()))],
                                                     names=["label", "id", "copies", "vector", "leaves"])

        label = nodes.schema["label"].dataType.simpleString()
        placed = same.select("label", "id", "copies", "vector").mapInArrow(
            to_leaves, f"label {label}, id long, copies long, vector array<double>, leaves array<long>")
        found = _in_parts(placed.withColumn("leaf", F.explode("leaves")), part_rows).groupBy("label", "leaf", "low", "high").applyInArrow(
            _compare(cosine), "id long, links long, root long")
        links = found if links is None else links.union(found)
    ids = rows.filter("content is not null").select("vec_id", "label", "content", "vector").join(
        nodes, ["label", "content", "vector"]).select("vec_id", "id", "copies")
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, spark)
    edges = links.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = connected_components(edges).withColumnRenamed("component", "component_id")
    counted = (ids.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id").join(groups, "id", "left")
               .select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    alone = rows.filter("content is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return counted.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
