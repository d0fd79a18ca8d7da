"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer products, several candidates at a time (Kronecker packing): their components, shifted to be
non-negative, lie in separate fields of one wide number.  One product per anchor component then adds up all fields at
once, and the sums are read off field by field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.scores import near_top
from vitrine.llm.components import stored
from vitrine.operators.common import top_k_per_group

EXACT_BITS = 53  # whole numbers of this size are exact in a double, and products of doubles are fast
LABEL_GROUPS = 16
ANCHOR_TILE, VECTOR_TILE = 512, 4096
_LIMITS = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices; Python integers where 64 bits might not do."""
    low_a, low_v = (min(0, int(x.min(initial=0))) for x in (anchors, vectors))
    top_a, top_v = int(anchors.max(initial=0)) - low_a, int(vectors.max(initial=0)) - low_v
    width = anchors.shape[1]
    bits = max(1, (width * top_a * top_v).bit_length())
    fields = EXACT_BITS // bits
    wide = fields == 0  # then two candidates share one integer of any length
    fields = fields or 2
    kind = object if wide else np.float64
    a, v = anchors.astype(object if wide else np.int64) - low_a, vectors.astype(object if wide else np.int64) - low_v
    v = np.concatenate([v, np.zeros((-len(v) % fields, width), v.dtype)]).reshape(fields, -1, width)
    packed = sum(v[i] * (1 << bits * i) for i in range(fields))
    sums = a.astype(kind) @ packed.astype(kind).T
    sums = sums if wide else sums.astype(np.int64)
    scores = np.concatenate([(sums >> bits * i) & ((1 << bits) - 1) for i in range(fields)], axis=1)[:, : len(vectors)]
    # Take the shifts out again: (a - low_a)(v - low_v) = a v - low_v a - low_a v + low_a low_v, summed over components.
    exact = object if wide else np.int64
    scores += low_v * anchors.astype(exact).sum(axis=1)[:, None] - width * low_a * low_v
    scores += low_a * vectors.astype(exact).sum(axis=1)[None]
    return scores


def _numbered(rows: DataFrame, size: int) -> tuple[DataFrame, dict[int, range]]:
    """Rows with a ``tile`` of about ``size`` rows each, and every label group's tiles.

    Labels fall into 16 groups.  A tile holds rows of one group, so positives are sought in one group's tiles only, and a
    frequent label fills as many tiles as it needs.
    """
    rows = rows.withColumn("group", F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)))
    tiles, at = {}, 0
    for row in rows.groupBy("group").count().orderBy("group").collect():  # at most one row per group
        tiles[row["group"]] = range(at, at := at + row["count"] // size + 1)
    first, count = (_looked_up({k: f(v) for k, v in tiles.items()}) for f in (lambda x: x.start, len))
    return rows.withColumn("tile", first + F.pmod(F.xxhash64("id"), count)), tiles


def _looked_up(values: dict[int, int]) -> Column:
    """The value of each row's label group."""
    return F.coalesce(*(F.when(F.col("group") == k, F.lit(v)) for k, v in values.items()), F.lit(1)).cast("long")


def _pack(table: pa.Table) -> pa.Table:
    """One tile as one row, by id.  Of rows with the same id and label the one with the smallest vector counts."""
    rows: dict[tuple, dict] = {}
    for row in table.to_pylist():
        key = row["id"], row["label"]
        if key not in rows or row["vector"] < rows[key]["vector"]:
            rows[key] = row
    kept = [rows[key] for key in sorted(rows)]
    return pa.table({
        "group": table["group"][:1], "tile": table["tile"][:1], "width": table["width"][:1],
        "ids": pa.array([[x["id"] for x in kept]], pa.list_(pa.int64())), "labels": pa.array([[x["label"] for x in kept]], pa.list_(pa.string())),
        "matrix": pa.array([np.array([x["vector"] for x in kept], np.int64).tobytes()], pa.binary()),
        "sought": pa.array([[x["sought"] for x in kept]], pa.list_(pa.list_(pa.int64())))})


def _packed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("width", F.size("vector")).groupBy("tile", "width").applyInArrow(
        _pack, "group long, tile long, width int, ids array<long>, labels array<string>, matrix binary, sought array<array<long>>")


def best_keys(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, int]:
    """Scores and columns as single numbers, ascending per row: higher scores last, of equal ones the first column last.

    Returns them with the number that stands for "not allowed", which is below all others.
    """
    width = scores.shape[1]
    if scores.dtype != object and max(abs(int(scores.max(initial=0))), abs(int(scores.min(initial=0)))) >= 2**61 // width:
        scores = scores.astype(object)
    keys = scores * width + np.arange(width - 1, -1, -1)
    never = int(keys.min(initial=0)) - 1
    return np.sort(np.where(allowed, keys, never), axis=1), never


def _meet(anchors: DataFrame, vectors: DataFrame, tasks: int, choose) -> DataFrame:
    """Every anchor tile with the vector tiles that it names in ``tile``; ``choose`` picks hits from their scores."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = batch.slice(i, 1).to_pylist()[0]
                ids, own = np.array(pair["ids"]), np.array(pair["anchor_ids"])
                scores = packed_products(*(np.frombuffer(pair[x], np.int64).reshape(-1, pair["width"]) for x in ("anchors", "matrix")))
                _, labels = np.unique(np.array(pair["anchor_labels"] + pair["labels"]), return_inverse=True)
                same = labels[: len(own), None] == labels[None, len(own) :]
                hits = choose(scores, same, own[:, None] != ids[None], pair["anchor_sought"])
                row, sought, column, score = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": pa.array(own[list(row)] if row else [], pa.int64()), "sought": pa.array(sought, pa.int64()),
                    "vec_id": pa.array(ids[list(column)] if row else [], pa.int64()), "score": pa.array(score, pa.int64())})

    names = {"ids": "anchor_ids", "labels": "anchor_labels", "matrix": "anchors", "sought": "anchor_sought"}
    # A merge join: the anchors look small enough to broadcast before they are repeated for every tile.
    anchors, vectors = (x.repartition(tasks, "tile", "width") for x in (anchors.withColumnsRenamed(names).drop("group"), vectors.drop("sought", "group")))
    pairs = anchors.hint("merge").join(vectors, ["tile", "width"])
    return pairs.mapInArrow(best, "anchor_id long, sought long, vec_id long, score long")


def _hits(keys: np.ndarray, end: int, k: int, least: int, width: int) -> list[tuple[int, int]]:
    """The k best (column, score) before ``end`` in one row of ``best_keys`` whose key is at least ``least``."""
    found = [int(x) for x in keys[max(0, end - k) : end][::-1] if x >= least]
    return [(width - 1 - x % width, min(max(x // width, _LIMITS.min), _LIMITS.max)) for x in found]


def best_between(scores: np.ndarray, allowed: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each asked row, its k best allowed scores from ``low`` to ``high``: (number of the question, column, score).

    Of equal scores the first column comes first.  Scores and limits must be below 2**40 in size.
    """
    # A row's k best scores under its lowest ceiling, and all above them, hold the answers to all its questions.
    ceiling = np.full(len(scores), -(2**41))
    np.maximum.at(ceiling, row, -high)
    ceiling = -ceiling
    under = np.where(allowed & (scores <= ceiling[:, None]), scores, -np.inf)
    least = np.full(len(scores), -np.inf)
    r, c = near_top(under, k)
    enough = np.bincount(r, minlength=len(scores)) >= k
    lowest = np.full(len(scores), np.inf)
    np.minimum.at(lowest, r, under[r, c])
    least[enough] = lowest[enough]
    floor = np.full(len(scores), np.inf)
    np.minimum.at(floor, row, low)
    r, c = np.divmod(np.flatnonzero(allowed & (scores >= np.maximum(least, floor)[:, None])), scores.shape[1])
    score = scores[r, c]
    order = np.lexsort((c, -score, r))
    r, c, score = r[order], c[order], score[order]
    first = np.searchsorted(r * 2**42 - score, row * 2**42 - high)
    at = first[:, None] + np.arange(k)
    question = np.broadcast_to(np.arange(len(row))[:, None], at.shape)[at < len(r)]
    at = at[at < len(r)]
    kept = (r[at] == row[question]) & (score[at] >= low[question])
    return question[kept], c[at[kept]], score[at[kept]]


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score almost as high.

    Both tables hold (id, label, vector) with array<long> vectors; other columns are ignored.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner product.  A negative has another label and scores between
    ``band[0]`` and ``band[1]`` percent of the positive.  Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), ``rank`` counting the ``negatives`` best from 1.

    Ties go to the smaller id, and fewer rows are returned where there are no more.  Rows with a null id, label or vector, an
    empty vector or null components take no part; vectors of different lengths never meet.  Rows that repeat id and label
    count once, with the smallest vector.  Scores beyond the range of a long stop at its ends.  No rows give no result.

    Every anchor meets every vector, in tiles; the tables are never joined row by row.
    """
    clean = "id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    anchors, vectors = (x.select(F.col("id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), "vector",
                                 F.lit(None).cast("array<long>").alias("sought")).filter(clean) for x in (anchors, vectors))
    vectors, tiles = _numbered(vectors, VECTOR_TILE)
    vectors, anchors = stored(_packed(vectors), vectors.sparkSession), _numbered(anchors, ANCHOR_TILE)[0]

    def small(scores) -> bool:
        return scores.dtype != object and max(int(scores.max(initial=0)), -int(scores.min(initial=0))) < 2**40

    def best_of_label(scores, same, other, _):
        if small(scores):
            rows = np.arange(len(scores))
            row, column, score = best_between(scores, same & other, rows, np.full(len(rows), -(2**40)), np.full(len(rows), 2**40), positives)
            return list(zip(row.tolist(), [None] * len(row), column.tolist(), score.tolist(), strict=True))
        keys, never = best_keys(scores, same & other)
        return [(row, None, *hit) for row in range(len(keys)) for hit in _hits(keys[row], keys.shape[1], positives, never + 1, keys.shape[1])]

    def best_in_band(scores, same, other, sought):
        wanted = [(row, score) for row, found in enumerate(sought) for score in found]
        if small(scores) and all(abs(score) < 2**40 for _, score in wanted):
            row, score = np.array(wanted, np.int64).reshape(-1, 2).T
            asked, column, found = best_between(scores, ~same & other, row, -(-band[0] * score // 100), band[1] * score // 100, negatives)
            return list(zip(row[asked].tolist(), score[asked].tolist(), column.tolist(), found.tolist(), strict=True))
        keys, never = best_keys(scores, ~same & other)
        found, width = [], keys.shape[1]
        for row, wanted in enumerate(sought):
            for score in wanted:
                low, high = -(-band[0] * score // 100), band[1] * score // 100
                end = int(np.searchsorted(keys[row], (high + 1) * width))
                found += [(row, score, *hit) for hit in _hits(keys[row], end, negatives, max(never + 1, low * width), width)]
        return found

    n_tiles = max([x.stop for x in tiles.values()], default=1)
    first, last = (_looked_up({k: f(v) for k, v in tiles.items()}) for f in (lambda x: x.start, lambda x: x.stop - 1))
    own_group = _packed(anchors).filter(F.col("group").isin(*tiles)).withColumn("tile", F.explode(F.sequence(first, last)))
    order = [F.desc("score"), F.col("vec_id")]
    best = stored(top_k_per_group(_meet(own_group, vectors, n_tiles, best_of_label), ["anchor_id"], order, positives), vectors.sparkSession)

    asked = anchors.drop("sought").join(best.groupBy("anchor_id").agg(F.collect_set("score").alias("sought")), F.col("id") == F.col("anchor_id"))
    everywhere = _packed(asked.drop("anchor_id")).withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))))
    found = top_k_per_group(_meet(everywhere, vectors, n_tiles, best_in_band), ["anchor_id", "sought"], order, negatives)
    return best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("sought")).join(found, ["anchor_id", "sought"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("sought").alias("positive_score"), F.col("score").alias("negative_score"))
