"""Removal of long byte strings that already occurred earlier in the corpus.

The decision comes from suffix arrays: suffixes are sorted, and a suffix repeats an earlier
one if the previous or next smaller position in that order shares at least 100 bytes with it
(its longest previous factor).  One array over the whole corpus would not fit anywhere, so suffixes
that can share 100 bytes are brought together first.  Every 100-byte string is represented by
its smallest 48-byte hash (its anchor); equal strings have equal anchors at equal distances.
Anchors that occur once are settled.  For the others, the text around them goes to the bucket
of the anchor, where a suffix array over this text finds the strings that occurred before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm import rolling
from vitrine.llm.blocks import by_bucket, in_blocks, in_order, joined, on_unique_ids, pieces, replies

WIDTH = 100
ANCHOR = 48
REACH = WIDTH - ANCHOR + 1  # anchors in one string; a run of strings with one anchor is no longer
SORTED_BYTES = 1 << 20  # one suffix array
HOT = SORTED_BYTES // (WIDTH + REACH)  # from so many occurrences, an anchor's strings are spread by their full content

_ANSWER = "block long, bucket long, step int, mask binary"
_PLACE = np.uint64((1 << 21) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values."""
    n, step = len(values) - width + 1, 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step : width - step + n])


def _runs_of_text(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 100-byte strings with the same anchor, within one text each.

    Returns the anchors' hashes, the runs' starts and lengths, and the prefix sums of the bytes.
    """
    sums = rolling.prefix_sums(rolling.byte_values()[text])
    starts, lengths, keys = [], [], []
    hashes = rolling.windows(sums, ANCHOR)
    for part in range(0, max(0, len(text) - WIDTH + 1), SORTED_BYTES):  # long texts, with the place in the low bits
        end = min(part + SORTED_BYTES, len(text) - WIDTH + 1)
        near = hashes[part : end + REACH - 1]
        packed = (near & ~_PLACE) | np.arange(len(near), dtype=np.uint64)
        anchor = (_smallest(packed, REACH) & _PLACE).astype(np.int64) + part
        at = np.arange(part, end)
        whole = np.ones(end - part + WIDTH, bool)
        for cut in bounds[(bounds > part) & (bounds < end + WIDTH)].tolist():
            whole[max(0, cut - WIDTH + 1 - part) : cut - part] = False
        at, anchor = at[whole[: end - part]], anchor[whole[: end - part]]
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        starts.append(at[first])
        lengths.append(np.diff(np.append(first, len(at))))
        keys.append(rolling.mixed(hashes[anchor[first]]))  # smallest hashes are all low; their buckets must not be
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), sums
    return np.concatenate(keys), np.concatenate(starts), np.concatenate(lengths), sums


def _distinct_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found = [_runs_of_text(text, bounds)[0] for _, text, bounds in pieces(table)]
    return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)


def _ask_anchors(n_buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = _distinct_anchors(table)
        parts = list(by_bucket(keys, n_buckets))
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "keys": pa.array([(keys[s] >> np.uint64(8)).astype(np.uint32).tobytes() for _, s in parts], pa.binary()),
            "counts": pa.array([np.minimum(counts[s], 65535).astype(np.uint16).tobytes() for _, s in parts], pa.binary())})
    return ask


def _answer_anchors(table: pa.Table) -> pa.Table:
    """0 for an anchor that occurs once, 1 for a repeated one, 2 for one too frequent for one suffix array."""
    keys, ends = joined(table, "keys", np.uint32)
    counts, _ = joined(table, "counts", np.uint16)
    _, group = np.unique(keys, return_inverse=True)
    total = np.bincount(group, counts)[group] if len(keys) else counts
    return _answers(table, (total > 1).astype(np.uint8) + (total >= HOT), ends, 1)


def _answers(table: pa.Table, values: np.ndarray, ends: np.ndarray, step: int) -> pa.Table:
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([step] * len(table), pa.int32()),
                     "mask": pa.array([x.tobytes() for x in np.split(values, ends[:-1])], pa.binary())})


def _repeated_runs(texts: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """The block's runs with a repeated anchor, in text order.

    Returns their content's hash, row, start in the text and length.  Runs of a very frequent
    anchor are split into single strings, so that no bucket gets all their surroundings.
    """
    keys, _ = _distinct_anchors(texts)
    kinds = replies(answers, "mask", np.uint8, step=1)
    out = []
    for row, text, bounds in pieces(texts):
        anchors, starts, lengths, sums = _runs_of_text(text, bounds)
        kind = kinds[np.searchsorted(keys, anchors)]
        many = np.where(kind == 2, lengths, 1)[kind > 0]
        anchors, starts, lengths, hot = (np.repeat(x[kind > 0], many) for x in (anchors, starts, lengths, kind == 2))
        starts = starts + np.where(hot, np.arange(len(starts)) - np.repeat(np.cumsum(many) - many, many), 0)
        lengths = np.where(hot, 1, lengths)
        content = rolling.spans(sums, starts, starts + lengths + WIDTH - 1)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        # The high bits choose the bucket: the anchor's, or the string's own for a hot anchor.
        home = np.where(hot, content, anchors)
        out.append((home, content, row + rows, starts - bounds[rows], lengths))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def _leaders(runs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of runs with the same content, by bucket key, and every run's leader."""
    home, content, *_ = runs
    _, first, group = np.unique(content, return_index=True, return_inverse=True)
    order = np.lexsort((content[first], home[first]))
    place = np.empty(len(first), np.int64)
    place[order] = np.arange(len(first))
    return first[order], place[group]


def _ask_runs(n_buckets: int):
    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = in_order(texts)
        runs = _repeated_runs(texts, answers)
        lead, _ = _leaders(runs)
        home, _, rows, starts, lengths = (x[lead] for x in runs)
        ids = texts["doc_id"].to_numpy()
        data = np.concatenate([text for _, text, _ in pieces(texts)] or [np.zeros(0, np.uint8)])
        offsets = np.concatenate([[0], np.cumsum([n for _, _, bounds in pieces(texts) for n in np.diff(bounds).tolist()])]).astype(np.int64)
        parts = list(by_bucket(home, n_buckets))
        return pa.table({
            "block": pa.array([texts["block"][0].as_py()] * len(parts) if len(texts) else [], pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "home": pa.array([home[s].tobytes() for _, s in parts], pa.binary()),
            "ids": pa.array([ids[rows[s]].astype(np.int64).tobytes() for _, s in parts], pa.binary()),
            "starts": pa.array([starts[s].astype(np.int64).tobytes() for _, s in parts], pa.binary()),
            "lengths": pa.array([lengths[s].astype(np.uint8).tobytes() for _, s in parts], pa.binary()),
            "data": pa.array([_gather(data, offsets[rows[s]] + starts[s], lengths[s] + WIDTH - 1).tobytes() for _, s in parts], pa.binary())})
    return ask


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``starts[i] : starts[i] + lengths[i]`` one after the other."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix of at most 2**20 bytes by its first 80 bytes, by prefix doubling from 5 bytes."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key[: n - i] |= text[i:].astype(np.uint64) << np.uint64(8 * (4 - i))
    ranks, low = _ranked(key), 5
    while low < 80:
        key = ranks << np.uint64(20)
        key[: n - low] |= ranks[low:]
        ranks, low = _ranked(key), low * 2
    return ranks


def _ranked(key: np.ndarray) -> np.ndarray:
    """Dense ranks of keys below 2**40; the place in the low bits makes this a plain sort."""
    packed = np.sort((key << np.uint64(20)) | np.arange(len(key), dtype=np.uint64))
    new = np.zeros(len(key), np.uint64)
    new[1:] = (packed[1:] >> np.uint64(20)) != (packed[:-1] >> np.uint64(20))
    ranks = np.empty(len(key), np.uint64)
    ranks[(packed & np.uint64((1 << 20) - 1)).astype(np.int64)] = np.cumsum(new)
    return ranks


def smaller_before(places: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each suffix of a suffix array, whether a smaller place stands before it in its group.

    Every pointer starts at the suffix before and, while that one's place is greater, takes over its pointer; all
    suffixes between a pointer's ends have greater places, so it ends at the previous smaller one.
    """
    before = np.arange(-1, len(places) - 1)
    waiting = np.arange(1, len(places))
    while len(waiting := waiting[(before[waiting] >= 0) & (group[before[waiting]] == group[waiting]) & (places[before[waiting]] > places[waiting])]):
        before[waiting] = before[before[waiting]]
    return (before >= 0) & (group[before] == group)


def has_previous_factor(text: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor at each start, among those with smaller ``places``, has 100 bytes or more.

    In suffix order, it begins at the previous or at the next smaller place.  Suffixes that share 100 bytes are
    neighbours, so only groups of them are looked at, and one of the two must lie in the suffix's own group.
    """
    ranks = suffix_ranks(text)
    key = (ranks[starts] << np.uint64(20)) | ranks[starts + WIDTH - 80]
    suffixes = np.argsort(key, kind="stable")
    same = np.append(key[suffixes[1:]] == key[suffixes[:-1]], False)
    shared = suffixes[same | np.append(False, same[:-1])]
    group, places = key[shared], places[shared]
    out = np.zeros(len(starts), bool)
    out[shared] = smaller_before(places, group) | smaller_before(places[::-1], group[::-1])[::-1]
    return out


def _answer_runs(table: pa.Table) -> pa.Table:
    """A 64-bit mask per run: which of its strings occurred earlier."""
    home, ends = joined(table, "home", np.uint64)
    ids, _ = joined(table, "ids", np.int64)
    starts, _ = joined(table, "starts", np.int64)
    lengths = joined(table, "lengths", np.uint8)[0].astype(np.int64)
    data, _ = joined(table, "data", np.uint8)
    sizes = lengths + WIDTH - 1
    offsets = np.cumsum(sizes) - sizes
    rank = np.empty(len(home), np.int64)
    rank[np.lexsort((starts, ids))] = np.arange(len(home))  # place in the corpus
    masks = np.zeros(len(home), np.uint64)
    order = np.argsort(home, kind="stable")
    heads = np.flatnonzero(np.append(True, home[order][1:] != home[order][:-1])) if len(home) else np.zeros(0, np.int64)
    total = np.concatenate([[0], np.cumsum(sizes[order])])
    at = 0
    while at < len(heads):  # as many anchors as one suffix array holds
        stop = max(at + 1, int(np.searchsorted(total[heads], total[heads[at]] + SORTED_BYTES, side="right")) - 1)
        members = order[heads[at] : heads[stop] if stop < len(heads) else len(order)]
        masks[members] = _earlier(data, offsets[members], lengths[members], rank[members])
        at = stop
    return _answers(table, masks, ends, 2)


def _earlier(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Masks of the strings that occur earlier among these runs; copies of a run are folded to its first."""
    sizes = lengths + WIDTH - 1
    text = _gather(data, offsets, sizes)
    content = rolling.spans(rolling.prefix_sums(rolling.byte_values()[text]), np.cumsum(sizes) - sizes, np.cumsum(sizes))
    order = np.lexsort((rank, content))
    first = order[np.append(True, content[order][1:] != content[order][:-1])]
    masks = (np.uint64(1) << lengths.astype(np.uint64)) - np.uint64(1)  # later copies go as a whole
    masks[first] = 0
    text = _gather(data, offsets[first], sizes[first])
    lengths, begins = lengths[first], np.cumsum(sizes[first]) - sizes[first]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    run = np.repeat(np.arange(len(first)), lengths)
    found = has_previous_factor(text, begins[run] + step, rank[first][run] * 64 + step)
    np.bitwise_or.at(masks, first[run[found]], np.uint64(1) << step[found].astype(np.uint64))
    return masks


def _without_cut_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Removes the rest of every character of which a byte is removed."""
    first = np.flatnonzero((text & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(text)))) if len(text) else gone


def _remove(texts: pa.Table, answers: pa.Table, whole_characters: bool) -> pa.Table:
    texts = in_order(texts)
    runs = _repeated_runs(texts, answers)
    lead, leader = _leaders(runs)
    _, _, rows, starts, lengths = runs
    masks = replies(answers, "mask", np.uint64, step=2)[leader]
    copies = lead[leader] != np.arange(len(leader))
    masks = np.where(copies, (np.uint64(1) << lengths.astype(np.uint64)) - np.uint64(1), masks)
    kept, counts = [], []
    for row, text, bounds in pieces(texts):
        here = slice(*np.searchsorted(rows, [row, row + len(bounds) - 1]))
        begins = bounds[rows[here] - row] + starts[here]
        cover = np.zeros(len(text) + 1, np.int64)
        for i in range(REACH):
            hit = begins[(masks[here] >> np.uint64(i)) & np.uint64(1) > 0] + i
            np.add.at(cover, hit, 1)
            np.add.at(cover, hit + WIDTH, -1)
        gone = np.cumsum(cover)[:-1] > 0
        if whole_characters:
            gone = _without_cut_characters(text, gone)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = bounds[:-1][bounds[:-1] < len(text)]
        opens[edge] = gone[edge]
        left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
        data = text[~gone].tobytes()
        kept += [data[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
        counts.append(np.stack([np.diff(bounds), np.diff(bounds) - np.diff(left), np.diff(np.concatenate([[0], np.cumsum(opens)])[bounds])]))
    n_bytes, n_removed, n_spans = np.concatenate(counts, axis=1)
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans,
                     "kept": pa.array(kept, pa.binary())})


def remove_repeated_bytes(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes that any earlier text of the corpus already holds.

    ``docs`` needs (doc_id, text); other columns are ignored.  Texts are compared as UTF-8.  A byte goes if a 100-byte
    string covers it that also starts earlier: in a document with a smaller doc_id, or before it in the same document,
    overlaps included.  Matches stay within one document each and are judged on the input.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row: ``n_spans`` counts the removed runs
    and ``kept`` holds the remaining bytes, which may cut a character; with ``whole_characters`` the rest of a cut one
    goes too, so that ``kept`` is UTF-8 again.  A null text counts as empty; rows that repeat a doc_id are documents of
    their own, ordered by a hash of their text; a null doc_id comes after all others; an empty table gives an empty result.
    """
    return on_unique_ids(docs, lambda unique: _removed(unique, whole_characters))


def _removed(docs: DataFrame, whole_characters: bool) -> DataFrame:
    texts, n_blocks = in_blocks(docs)
    n_buckets = 2 * n_blocks
    first = (texts.groupBy("block").applyInArrow(_ask_anchors(n_buckets), "block long, bucket long, keys binary, counts binary")
             .groupBy("bucket").applyInArrow(_answer_anchors, _ANSWER))
    asked = "block long, bucket long, home binary, ids binary, starts binary, lengths binary, data binary"
    second = (texts.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(_ask_runs(n_buckets), asked)
              .groupBy("bucket").applyInArrow(_answer_runs, _ANSWER))
    return (texts.groupBy("block").cogroup(first.union(second).groupBy("block"))
            .applyInArrow(lambda texts, answers: _remove(texts, answers, whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
