"""Removal of word passages that an earlier document already holds.

Matches are found through difference-cover anchors.  Word positions are taken modulo 7 and
only 7-word windows at residues 0, 1 and 3 are hashed.  Every difference modulo 7 occurs
between two of these residues, so two equal 13-word windows, wherever they start, hold an
equal anchor at the same distance from their start.  Only windows around an anchor that
occurs twice are then extended to their full 13 words and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import rolling
from vitrine.llm.blocks import NO_ID, by_bucket, in_blocks, in_order, joined, pieces, replies

PERIOD = 7
COVER = (0, 1, 3)
WIDTH = 13
ANCHOR = WIDTH - PERIOD + 1

_ANSWER = "block long, bucket long, step int, mask binary"


def _block_words(table: pa.Table):
    """Per piece of a block: first row, bytes, words' hashes, starts and ends, and the texts' first words."""
    for row, text, bounds in pieces(table):
        yield row, text, *rolling.word_hashes(text, bounds, lower=False)


def _room(first: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` words from each word ends within the word's text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(first[-1]) + width <= ends


def _anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word numbers of the windows at cover positions."""
    place = (np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))) % PERIOD
    at = np.flatnonzero(np.isin(place, COVER) & _room(first, ANCHOR))
    return rolling.windows(rolling.prefix_sums(hashes), ANCHOR)[at] if len(at) else np.zeros(0, np.uint64), at


def _distinct_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = [_anchors(hashes, first)[0] for _, _, hashes, _, _, first in _block_words(table)]
    return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)


def _windows(table: pa.Table, shared: np.ndarray):
    """Per piece: (row, text, starts, ends, first, candidate windows' hashes, word numbers and rows)."""
    for row, text, hashes, begin, end, first in _block_words(table):
        keys, at = _anchors(hashes, first)
        where = np.searchsorted(shared, keys)
        hit = at[(where < len(shared)) & (shared[np.minimum(where, len(shared) - 1)] == keys)] if len(shared) else at[:0]
        near = np.zeros(first[-1] + 1, np.int64)  # windows that start up to PERIOD - 1 words before a shared anchor
        np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
        np.add.at(near, hit + 1, -1)
        words = np.flatnonzero((np.cumsum(near)[:-1] > 0) & _room(first, WIDTH))
        full = rolling.windows(rolling.prefix_sums(hashes), WIDTH)[words] if len(words) else np.zeros(0, np.uint64)
        yield row, text, begin, end, first, full, words, row + np.searchsorted(first, words, side="right") - 1


def _first_holders(table: pa.Table, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct candidate windows and the smallest doc_id that holds each."""
    ids = table["doc_id"].to_numpy()
    found = [(full, rows) for *_, full, _, rows in _windows(table, shared)]
    full = np.concatenate([x[0] for x in found] or [np.zeros(0, np.uint64)])
    rows = np.concatenate([x[1] for x in found] or [np.zeros(0, np.int64)])
    distinct, lead = np.unique(full, return_index=True)  # rows go up by doc_id, so the first is the smallest
    return distinct, ids[rows[lead]]


def _ask_anchors(n_buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = _distinct_anchors(table)
        parts = list(by_bucket(keys, n_buckets))
        block = table["block"][0].as_py()
        return pa.table({
            "block": pa.array([block] * len(parts), pa.int64()), "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "keys": pa.array([(keys[s] >> np.uint64(8)).astype(np.uint32).tobytes() for _, s in parts], pa.binary()),
            "twice": pa.array([np.packbits(counts[s] > 1).tobytes() for _, s in parts], pa.binary())})
    return ask


def _answer_anchors(table: pa.Table) -> pa.Table:
    keys, ends = joined(table, "keys", np.uint32)
    sizes = np.diff(ends, prepend=0)
    twice = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in
                            zip(table["twice"].to_pylist(), sizes.tolist(), strict=True)]).astype(bool)
    ordered = np.sort(np.concatenate([keys, keys[twice]]))
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    where = np.minimum(np.searchsorted(repeated, keys), max(0, len(repeated) - 1))
    shared = repeated[where] == keys if len(repeated) else np.zeros(len(keys), bool)
    return _answers(table, shared, ends, 1)


def _answers(table: pa.Table, mask: np.ndarray, ends: np.ndarray, step: int) -> pa.Table:
    """One answer row per asking block: a byte for each key it sent."""
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([step] * len(table), pa.int32()),
                     "mask": pa.array([x.astype(np.uint8).tobytes() for x in np.split(mask, ends[:-1])], pa.binary())})


def _ask_windows(n_buckets: int):
    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = in_order(texts)
        shared = _shared_anchors(texts, answers)
        keys, holders = _first_holders(texts, shared)
        parts = list(by_bucket(keys, n_buckets))
        return pa.table({
            "block": pa.array([texts["block"][0].as_py()] * len(parts) if len(texts) else [], pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "keys": pa.array([keys[s].tobytes() for _, s in parts], pa.binary()),
            "holders": pa.array([holders[s].astype(np.int64).tobytes() for _, s in parts], pa.binary())})
    return ask


def _answer_windows(table: pa.Table) -> pa.Table:
    keys, ends = joined(table, "keys", np.uint64)
    holders, _ = joined(table, "holders", np.int64)
    order = np.lexsort((holders, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    smallest = np.empty(len(keys), np.int64)
    smallest[order] = holders[order][new][np.cumsum(new) - 1]
    return _answers(table, smallest < holders, ends, 2)


def _shared_anchors(texts: pa.Table, answers: pa.Table) -> np.ndarray:
    keys, _ = _distinct_anchors(texts)
    return keys[replies(answers, "mask", np.uint8, step=1).astype(bool)]


def _remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
    texts = in_order(texts)
    ids = texts["doc_id"].to_numpy()
    shared = _shared_anchors(texts, answers)
    keys, holders = _first_holders(texts, shared)
    elsewhere = replies(answers, "mask", np.uint8, step=2).astype(bool)
    n_words, n_removed, kept = [], [], []
    for _, text, begin, end, first, full, words, rows in _windows(texts, shared):
        at = np.searchsorted(keys, full)
        later = words[elsewhere[at] | (holders[at] < ids[rows])] if len(full) else words
        cover = np.zeros(first[-1] + 1, np.int64)
        np.add.at(cover, later, 1)
        np.add.at(cover, later + WIDTH, -1)
        gone = np.cumsum(cover)[:-1] > 0
        n_words.append(np.diff(first))
        n_removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[first]))
        kept += _kept_texts(text, begin, end, first, ~gone)
    return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(np.concatenate(n_words), pa.int64()),
                     "n_removed": pa.array(np.concatenate(n_removed), pa.int64()), "text": pa.array(kept, pa.string())})


def _kept_texts(text: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, keep: np.ndarray) -> list[str]:
    """Each text's kept words joined by single spaces."""
    begin, end = begin[keep], end[keep]
    bounds = np.concatenate([[0], np.cumsum(keep)])[first]
    sizes = end - begin + 1  # a word and the space after it
    stops = np.concatenate([[0], np.cumsum(sizes)])
    out = text[np.minimum(np.repeat(begin - stops[:-1], sizes) + np.arange(stops[-1]), len(text) - 1)] if len(begin) else text[:0]
    out[stops[1:] - 1] = 32
    data = out.tobytes()
    return [data[a:max(a, b - 1)].decode() for a, b in zip(stops[bounds[:-1]].tolist(), stops[bounds[1:]].tolist(), strict=True)]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words that a document with a smaller doc_id holds in the same passage.

    ``docs`` needs (doc_id, text); other columns are ignored.  A word goes if any window of 13
    consecutive words covers it whose words also stand in this order in a document with a
    smaller doc_id.  Windows are judged on the input, so what is removed changes no other
    decision.  Words are runs of anything but ASCII white space, compared unchanged.

    Returns (doc_id, n_words, n_removed, text), one row per input row, with the kept words
    joined by one space.  A null text counts as empty; rows that repeat a doc_id never remove
    each other's words; a null doc_id comes after all others; an empty table gives an empty result.
    """
    texts, n_blocks = in_blocks(docs)
    n_buckets = n_blocks // 2 + 1
    sent = "block long, bucket long, keys binary"
    first = (texts.groupBy("block").applyInArrow(_ask_anchors(n_buckets), f"{sent}, twice binary")
             .groupBy("bucket").applyInArrow(_answer_anchors, _ANSWER))
    second = (texts.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(_ask_windows(n_buckets), f"{sent}, holders binary")
              .groupBy("bucket").applyInArrow(_answer_windows, _ANSWER))
    kept = (texts.groupBy("block").cogroup(first.union(second).groupBy("block"))
            .applyInArrow(_remove, "doc_id long, n_words long, n_removed long, text string"))
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
