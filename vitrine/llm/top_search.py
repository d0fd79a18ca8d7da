"""Exact search for the vectors with the highest inner product, by tiled matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.scores import near_top

FAN_IN = 16
SCORES = 1 << 22  # scores held at a time
_NONE = np.iinfo(np.int64).min


def _tiles(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors packed into ``count`` tiles by a hash of their id: (tile, width, ids, matrix), in the smallest type that holds them."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending")]).combine_chunks()
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)[first]
        largest = max(int(values.max()), -int(values.min()) - 1)
        values = values.astype(next(kind for kind in (np.int16, np.int32, np.int64) if largest <= np.iinfo(kind).max))
        return pa.table({"tile": table["tile"][:1], "width": table["width"][:1],
                         "ids": pa.array([ids.tobytes()], pa.binary()), "matrix": pa.array([values.tobytes()], pa.binary())})

    tile = F.pmod(F.xxhash64("id"), F.lit(count))
    return (vectors.select("id", "vector", F.size("vector").alias("width"), tile.alias("tile")).repartition(count, "tile", "width")
            .groupBy("tile", "width").applyInArrow(pack, "tile long, width int, ids binary, matrix binary"))


def _exact(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the fastest type whose products are exact: no partial sum exceeds the product of two lengths."""
    lengths = [float(np.sqrt(np.square(x.astype(float)).sum(axis=1).max(initial=0))) for x in (left, right)]
    largest = 1.001 * max(lengths[0] * lengths[1], *lengths)
    kind = next((kind for kind, limit in ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**63)) if largest < limit), object)
    return left.astype(kind), right.astype(kind)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row numbers, ids and scores of each query's k best vectors of a tile, ties to the smaller id.

    ``ids`` are sorted.  A query's own id is left out.
    """
    queries, vectors = _exact(queries, vectors)
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    found, step = [], max(1, SCORES // len(ids))
    for start in range(0, len(queries), step):
        scores = queries[start : start + step] @ vectors.T
        if scores.dtype == object:
            scores = np.clip(scores, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)
        none, place = -np.inf if scores.dtype.kind == "f" else _NONE, own[start : start + step]
        mine = np.flatnonzero(ids[place] == query_ids[start : start + step])
        scores[mine, place[mine]] = none
        row, column = near_top(scores, k)
        score = scores[row, column]
        row, column, score = (x[score > none] for x in (row, column, score))
        score = score.astype(np.int64)
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((start + row[kept], ids[column[kept]], score[kept]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * width)}").reshape(rows, width)


def search_top(queries: DataFrame, vectors: DataFrame, k: int = 5, query_tile: int = 2048, vector_tile: int | None = None) -> DataFrame:
    """The k vectors with the highest inner product for every query: (query_id, rank, vec_id, score).

    Both tables hold (id, vector) with array<long> vectors; other columns are ignored.  Queries and vectors are packed
    into tiles, every query tile meets every vector tile in one matrix product, and each product keeps only its k best
    per query.  These short lists are merged as a tree, 16 at a time.  Vector tiles grow with the table, up to 65,536 rows,
    since every one of them is sent all queries.

    Ties go to the smaller id.  A vector with the query's own id is left out; with fewer than k others all are returned.
    Null vectors, empty ones and ones with null components take no part, and vectors of different lengths never meet.
    Rows that repeat an id count once.  Scores beyond the range of a long stop at its ends.  No rows give no result.
    """
    clean = "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    queries, vectors = (x.select(F.col("id").cast("long").alias("id"), "vector").filter(clean) for x in (queries, vectors))
    n_queries, n_vectors = queries.count(), vectors.count()
    n_tiles = n_vectors // (vector_tile or min(65536, max(4096, n_vectors // 128))) + 1

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, ids = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                left, right = _matrix(pair["queries"], len(query_ids), pair["width"]), _matrix(pair["matrix"], len(ids), pair["width"])
                row, found, scores = best_in_tile(left, query_ids, right, ids, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[row], "list": np.full(len(row), pair["tile"]), "vec_id": found, "score": scores})

    asked = _tiles(queries, n_queries // query_tile + 1).withColumnsRenamed({"tile": "query_tile", "ids": "query_ids", "matrix": "queries"})
    meeting = asked.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long")))).repartition(n_tiles, "tile", "width")
    # A merge join: the queries of all tiles look small enough to broadcast before they are repeated for every tile.
    pairs = meeting.hint("merge").join(_tiles(vectors, n_tiles).repartition(n_tiles, "tile", "width"), ["tile", "width"])
    lists = pairs.mapInArrow(best, "query_id long, list long, vec_id long, score long")
    merged = lists.groupBy("query_id", "list").agg(_best_of(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id", "score")), k))
    while n_tiles > 1:
        n_tiles = -(-n_tiles // FAN_IN)
        merged = merged.groupBy("query_id", F.floor(F.col("list") / FAN_IN).alias("list")).agg(_best_of(F.flatten(F.collect_list("best")), k))
    return merged.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def _best_of(hits, k: int):
    return F.slice(F.array_sort(hits), 1, k).alias("best")
