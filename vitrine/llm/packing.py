"""Packing of tokenised documents into training sequences of one length, with next to no padding.

The pieces that a document leaves over after its full windows are counted by length.  Non-negative least squares then
finds how often to repeat each combination of up to four lengths that fills a window, so that together they use up the
lengths that there are.  The pieces held back fill the gaps that rounding leaves, cut where needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.byte_pairs import encoder, portions, read_vocabulary

UNITS = 32  # lengths are counted in 32nds of a window
DEPTH = 4
HELD_BACK = 0.1
SHARD_TOKENS = 2_000_000

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """All ways to fill a window with up to four lengths, one column each, counting every length."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int, largest: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < DEPTH:
            for part in range(min(left, largest), 0, -1):
                extend([*parts, part], left - part, part)

    extend([], UNITS, UNITS)
    return np.array([np.bincount(x, minlength=UNITS + 1)[1:] for x in found], float).T


def repeat_counts(histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts x of the combinations A that minimise |A x - histogram|, by multiplicative updates."""
    a = combinations()
    x = np.full(a.shape[1], histogram.sum() / a.sum())
    target = a.T @ histogram
    for _ in range(steps):
        x *= target / np.maximum(a.T @ (a @ x), 1e-12)
    return x


def pack(lengths: np.ndarray, window: int) -> list[Piece]:
    """Place documents of the given lengths into sequences; every token lies in exactly one piece.

    All sequences are full, but for at most a few at the end whose lengths are powers of two.
    """
    pieces: list[Piece] = []
    sequence = 0
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in range(UNITS + 1)]
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if left := length % window:
            waiting[-(-left * UNITS // window)].append((doc, length - left, left))
    plan = repeat_counts(np.array([len(x) for x in waiting[1:]], float) * (1 - HELD_BACK))
    for column in np.argsort(-plan, kind="stable").tolist():
        parts = np.repeat(np.arange(1, UNITS + 1), combinations()[:, column].astype(int)).tolist()
        for _ in range(round(plan[column])):
            if any(len(waiting[x]) < parts.count(x) for x in parts):
                break
            taken, offset = [waiting[x].pop() for x in parts], 0
            for doc, start, length in taken:
                pieces.append((doc, start, length, sequence, offset))
                offset += length
            if not _fill(pieces, waiting, sequence, offset, window):
                sequence = _finish(pieces, sequence, window)
                return pieces
            sequence += 1
    while any(waiting):
        if not _fill(pieces, waiting, sequence, 0, window):
            _finish(pieces, sequence, window)
            break
        sequence += 1
    return pieces


def _fill(pieces: list[Piece], waiting: list[list[tuple[int, int, int]]], sequence: int, offset: int, window: int) -> bool:
    """Fill a sequence from the pieces left, the best fitting first, and cut the last; False if they run out."""
    while offset < window:
        room = (window - offset) * UNITS // window
        at = next((x for x in (*range(room, 0, -1), *range(room + 1, UNITS + 1)) if waiting[x]), None)
        if at is None:
            return False
        doc, start, length = waiting[at].pop()
        used = min(length, window - offset)
        pieces.append((doc, start, used, sequence, offset))
        if used < length:
            waiting[-(-(length - used) * UNITS // window)].append((doc, start + used, length - used))
        offset += used
    return True


def _finish(pieces: list[Piece], sequence: int, window: int) -> int:
    """Deal an unfinished last sequence into ones whose lengths are powers of two, which need no padding."""
    open_pieces = []
    while pieces and pieces[-1][3] == sequence:
        open_pieces.append(pieces.pop())
    left = sum(x[2] for x in open_pieces)
    size = offset = 0
    for doc, start, length, *_ in reversed(open_pieces):
        while length:
            if offset == size:
                sequence, offset, size = sequence + (size > 0), 0, 1 << (left.bit_length() - 1)
                left -= size
            used = min(length, size - offset)
            pieces.append((doc, start, used, sequence, offset))
            doc, start, length, offset = doc, start + used, length - used, offset + used
    return sequence + 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenised documents cut and packed into sequences of ``window`` tokens.

    ``docs`` needs (doc_id, text); other columns are ignored.  Every text is encoded by the tokenizer file, a null one
    as empty, and followed by ``end_id``.  Documents are packed in shards of about two million tokens, each by its own
    length histogram, so nothing is shuffled.  All sequences are full, but for a few at a shard's end whose lengths
    are powers of two.

    Returns one row per piece: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).  ``start`` counts the
    document's tokens before the piece and ``offset`` those before it in its sequence; ``ids`` are little-endian unsigned
    32-bit integers.  Rows that repeat a doc_id are packed each on their own.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, rules = encoder(shared)
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        next_sequence, size = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for rows in portions(batch, "text"):
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    ids.append(doc_id)
                    tokens.append(np.append(rules.encode(text or ""), np.uint32(end_id)).astype("<u4"))
                    size += len(tokens[-1])
                    if size >= SHARD_TOKENS:
                        out, next_sequence = _rows(ids, tokens, window, next_sequence)
                        yield out
                        ids, tokens, size = [], [], 0
        if ids:
            yield _rows(ids, tokens, window, next_sequence)[0]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _rows(ids: list[int], tokens: list[np.ndarray], window: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(x) for x in tokens], np.int64)
    pieces = pack(lengths, window)
    doc, start, length, number, offset = np.array(pieces, np.int64).T
    parts = pa.array([tokens[d][s : s + n].tobytes() for d, s, n, *_ in pieces], pa.binary())
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([ids[x] for x in doc.tolist()], pa.int64()), "start": start, "length": length, "doc_tokens": lengths[doc],
        "sequence_id": number + sequence, "offset": offset, "ids": parts}), sequence + int(number.max()) + 1
