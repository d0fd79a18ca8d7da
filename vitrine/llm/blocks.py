"""Documents in blocks that ask each other about shared passages.

Documents are dealt by a hash into blocks of a few megabytes.  A task reads one
block, hashes its passages and sends each distinct hash once, packed into one binary value
per bucket of the hash space.  A bucket sees what every block sent it and answers each block.
A passage that a third of all documents share therefore costs one entry per block, not one
per document, and no task ever holds more than a block or a bucket.

The blocks are one shuffle of the texts.  Every pass over them has the same plan below the
Python step, so Spark writes that shuffle once and reuses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import stored

BLOCK_BYTES = 6 << 20
PIECE_BYTES = 1 << 20
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, after all others


def on_unique_ids(docs: DataFrame, operate: Callable[[DataFrame], DataFrame], refers: str | None = None) -> DataFrame:
    """``operate`` on (doc_id, text), each row as a document of its own even if ids repeat or are null.

    Such rows are numbered in the order of doc_id, null last, then by a hash of their text, and stored, so that every
    later read sees the same numbers.  Their ids come back in the result, in the column ``refers`` too.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return operate(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").orderBy(F.col("id").asc_nulls_last(), F.xxhash64("text"))
    rows = stored(rows.withColumn("doc_id", F.monotonically_increasing_id()), docs.sparkSession)
    done = operate(rows.select("doc_id", "text"))
    columns = done.columns
    for column in ["doc_id", refers] if refers else ["doc_id"]:
        done = done.join(rows.select(F.col("doc_id").alias(column), "id"), column).drop(column).withColumnRenamed("id", column)
    return done.select(*columns)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents as (block, doc_id, text), null text as empty and null id as ``NO_ID``, and the number of blocks."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = size // block_bytes + 1
    return texts.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks)).alias("block"), "doc_id", "text"), n_blocks


def in_order(table: pa.Table) -> pa.Table:
    """A block's rows by doc_id, then text, so that every pass sees them in the same order."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def pieces(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about a megabyte: first row, bytes, and each text's byte offsets."""
    texts = table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"]
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def by_bucket(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """The slices of sorted 64-bit keys that belong to each bucket, in bucket order."""
    if not len(keys):
        return
    buckets = ((keys >> np.uint64(40)) * np.uint64(n_buckets)) >> np.uint64(24)
    found, first = np.unique(buckets, return_index=True)
    for bucket, start, end in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)], strict=True):
        yield bucket, slice(start, end)


def replies(table: pa.Table, column: str, dtype: type, **where: int) -> np.ndarray:
    """The answers that a block got, joined in bucket order (the order in which it asked)."""
    rows = sorted((r for r in table.to_pylist() if all(r[k] == v for k, v in where.items())), key=lambda r: r["bucket"])
    return np.frombuffer(b"".join(r[column] for r in rows), dtype)


def joined(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values that a bucket was sent in one column, and where each sender's values end."""
    sent = [np.frombuffer(x, dtype) for x in table[column].to_pylist()]
    return (np.concatenate(sent) if sent else np.zeros(0, dtype)), np.cumsum([len(x) for x in sent])
