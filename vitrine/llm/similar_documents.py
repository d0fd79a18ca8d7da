"""Groups of documents whose 5-word shingles overlap by a Jaccard similarity of 0.75 or more.

1. Blocks of documents ask how many documents hold each shingle.  A document with fewer than
   75 % of its shingles in others has no partner and is done.
2. The rest are reduced to one document per distinct shingle set.  Any two similar sets share one
   of their rarest 25 % of shingles, so these link candidates into neighbourhoods.
3. Within a neighbourhood, T-occurrence search answers which sets share enough shingles with a
   given one: short inverted lists are merged and counted, the longest ones are only probed by
   binary search for the documents that can still reach the required overlap (DivideSkip).

Not every set is searched for.  Once a set's partners are known they need no search of their own
unless they could connect to a different group: after a pass over one set per group, only sets
outside the largest group of the neighbourhood are searched for.  A family of near copies thus
costs a few searches, and no two groups that a link connects stay apart.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import rolling
from vitrine.llm.blocks import by_bucket, in_blocks, in_order, joined, on_unique_ids, pieces, replies
from vitrine.llm.components import connected_components, stored

SHINGLE = 5
PERCENT = 75
TASK_SHINGLES = 3_000_000

_ANSWER = "block long, bucket long, step int, mask binary"
_SETS = "doc_id long, n_shingles long, content binary, shingles binary, rare array<long>"


def _needed(size: int) -> int:
    """Shingles that a set shares at least with any similar one."""
    return -(-PERCENT * size // 100)


def _shingle_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes of each text, sorted within a text, and where each text's set starts."""
    sets, sizes = [], []
    for _, text, bounds in pieces(table):
        hashes, _, _, first = rolling.word_hashes(text, bounds, lower=True)
        sums, counts = rolling.prefix_sums(hashes), np.diff(first)
        rows = np.repeat(np.arange(len(counts)), counts)
        whole = np.arange(len(hashes)) + SHINGLE <= first[1:][rows]
        starts = np.flatnonzero(whole)
        few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        values = np.concatenate([rolling.spans(sums, starts, starts + SHINGLE), rolling.spans(sums, first[few], first[few + 1])])
        owner = np.concatenate([rows[starts], few])
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        sets.append(values[new])
        sizes.append(np.bincount(owner[new], minlength=len(counts)))
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))]).astype(np.int64)
    return np.concatenate(sets or [np.zeros(0, np.uint64)]), first


def _ask_frequencies(n_buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_shingle_sets(table)[0], return_counts=True)
        parts = list(by_bucket(keys, n_buckets))
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "keys": pa.array([(keys[s] >> np.uint64(8)).astype(np.uint32).tobytes() for _, s in parts], pa.binary()),
            "counts": pa.array([np.minimum(counts[s], 65535).astype(np.uint16).tobytes() for _, s in parts], pa.binary())})
    return ask


def _answer_frequencies(table: pa.Table) -> pa.Table:
    """The number of documents per shingle as a power of two: 1 for a single one, 2 for up to three, and so on."""
    keys, ends = joined(table, "keys", np.uint32)
    counts, _ = joined(table, "counts", np.uint16)
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    total = np.bincount(group, counts[order]) if len(keys) else np.zeros(0)
    classes = np.empty(len(keys), np.uint8)
    classes[order] = np.frexp(total)[1][group]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([1] * len(table), pa.int32()),
                     "mask": pa.array([x.tobytes() for x in np.split(classes, ends[:-1])], pa.binary())})


def _candidates(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Every document's set size, and the sets of those that can have a partner, once per content in the block."""
    texts = in_order(texts)
    values, first = _shingle_sets(texts)
    classes = replies(answers, "mask", np.uint8, step=1)[np.searchsorted(np.unique(values), values)]
    sizes = np.diff(first)
    shared = np.diff(np.concatenate([[0], np.cumsum(classes > 1)])[first])
    contents: list[bytes | None] = [None] * len(texts)
    sets: list[bytes | None] = [None] * len(texts)
    rare: list[list[int] | None] = [None] * len(texts)
    seen = set()
    for i in np.flatnonzero((sizes > 0) & (100 * shared >= PERCENT * sizes)).tolist():
        own, rarity = values[first[i] : first[i + 1]], classes[first[i] : first[i + 1]]
        both = rolling.prefix_sums(own)[-1], np.bitwise_xor.reduce(rolling.mixed(own + np.uint64(1)))
        contents[i] = np.array([*both, len(own)], np.uint64).tobytes()
        if contents[i] not in seen:
            seen.add(contents[i])
            prefix = np.lexsort((own, rarity))[: len(own) - _needed(len(own)) + 1]
            sets[i], rare[i] = own.tobytes(), own[prefix][rarity[prefix] > 1].view(np.int64).tolist()
    return pa.table({"doc_id": texts["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "content": pa.array(contents, pa.binary()),
                     "shingles": pa.array(sets, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))})


class ShingleLists:
    """Inverted lists of a group of shingle sets: for each shingle, the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.holders = owner[order]
        starts = np.flatnonzero(np.append(True, values[order][1:] != values[order][:-1]))
        self.starts = np.append(starts, len(values))
        self.shingle = np.empty(len(values), np.int64)  # the list that each entry of each set belongs to
        self.shingle[order] = np.repeat(np.arange(len(starts)), np.diff(self.starts))

    def similar(self, i: int) -> np.ndarray:
        """The sets, itself included, whose Jaccard similarity with set ``i`` reaches the threshold."""
        lists = self.shingle[self.first[i] : self.first[i + 1]]
        begin, size = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
        need = _needed(len(lists))
        order = np.argsort(size, kind="stable")
        n_long = min(need - 1, int(need / (0.01 * math.log2(size.max() + 1) + 1)))
        short, long = order[: len(lists) - n_long], order[len(lists) - n_long :]
        ends = np.cumsum(size[short])
        merged = self.holders[np.repeat(begin[short] - ends + size[short], size[short]) + np.arange(ends[-1])]
        merged.sort(kind="stable")
        found = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        counts, found = np.diff(np.append(found, len(merged))), merged[found]
        for left, k in zip(range(n_long, 0, -1), long.tolist(), strict=True):
            able = counts + left >= need
            found, counts = found[able], counts[able]
            held = self.holders[begin[k] : begin[k] + size[k]]
            place = np.minimum(np.searchsorted(held, found), size[k] - 1)
            counts = counts + (held[place] == found)
        return found[100 * counts >= PERCENT * (len(lists) + self.sizes[found] - counts)]


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest number of a set in each set's group of directly or indirectly similar sets."""
    lists, group = ShingleLists(sets), np.arange(len(sets))
    searched, linked = np.zeros(len(sets), bool), np.zeros(len(sets), bool)

    def search(i: int) -> None:
        found = lists.similar(i)
        searched[i], linked[found] = True, True
        groups = np.unique(group[found])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]

    for i in range(len(sets)):
        if not linked[i]:
            search(i)
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero((group != largest) & ~searched).tolist():
        if group[i] != largest:
            search(i)
    return group


def _links(table: pa.Table) -> pa.Table:
    """Each document of a task with the first one of its group."""
    ids = table["doc_id"].to_numpy()
    _, first = np.unique(ids, return_index=True)
    shingles = table["shingles"].take(pa.array(first)).to_pylist()
    group = similar_groups([np.frombuffer(x, np.uint64) for x in shingles])
    return pa.table({"a": ids[first], "b": ids[first][group]})


def _linked(sets: DataFrame, task_shingles: int) -> DataFrame:
    """Links (a, b) that connect all similar sets; ``sets`` has (doc_id, n_shingles, shingles, rare)."""
    spark = sets.sparkSession
    holders = sets.select("doc_id", F.explode("rare").alias("shingle"))
    lowest = holders.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    near = holders.join(lowest, "shingle").select(F.col("doc_id").alias("a"), "b").distinct()
    members = stored(sets.select("doc_id", "n_shingles").join(
        connected_components(near).withColumnRenamed("id", "doc_id"), "doc_id"), spark)
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / task_shingles).alias("tasks"), F.min("doc_id").alias("pivot"))
    placed = (members.join(sizes, "component").withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks"))
              .select("doc_id", "component", "tasks", "task", (F.col("doc_id") == F.col("pivot")).alias("is_pivot")))
    full = sets.select("doc_id", "shingles")
    # A neighbourhood too large for one task is split; every part gets its first document, to which near copies link.
    tasks = placed.select("doc_id", "component", F.explode(F.when(
        F.col("is_pivot"), F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array("task"))).alias("task"))
    links = stored(full.join(tasks, "doc_id").groupBy("component", "task").applyInArrow(_links, "a long, b long").filter("a <> b"), spark)
    split = stored(placed.filter("tasks > 1"), spark)
    if split.isEmpty():
        return links
    # Then everything outside the largest group of a split neighbourhood meets every part of it.
    groups = split.join(connected_components(links).withColumnRenamed("component", "family").withColumnRenamed("id", "doc_id"),
                        "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    main = groups.groupBy("component", "family").count().groupBy("component").agg(F.max_by("family", F.struct("count", "family")).alias("main"))
    outside = groups.join(main, "component").filter("family <> main")
    parts = outside.groupBy("component").agg(F.ceil(F.count("*") / F.lit(1000)).alias("parts"))
    queries = (outside.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts"))
               .select("doc_id", "component", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), "part"))
    held = split.join(parts, "component").select("doc_id", "component", "task", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    more = full.join(queries.union(held), "doc_id").groupBy("component", "task", "part").applyInArrow(_links, "a long, b long")
    return links.union(more.filter("a <> b"))


def group_similar_documents(docs: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Connected groups of documents with at least 75 % of their shingles in common.

    ``docs`` needs (doc_id, text); other columns are ignored.  Words are runs of anything but ASCII white space with
    A-Z in lower case.  A document's set holds its distinct 5-word shingles; with fewer words, their whole sequence.
    Two documents link when ``100 * |intersection| >= 75 * |union|``.  ``task_shingles`` bounds what one task compares
    at once; it changes the work's division, not the result.

    Returns (doc_id, n_shingles, component_id), one row per input row; component_id is the smallest doc_id that links
    lead to, itself included.  Null, empty and blank texts have an empty set and link with nothing.  Rows that repeat
    a doc_id are documents of their own; a null doc_id comes after all others.  An empty table gives an empty result.
    """
    return on_unique_ids(docs, lambda unique: _grouped(unique, task_shingles), refers="component_id")


def _grouped(docs: DataFrame, task_shingles: int) -> DataFrame:
    spark = docs.sparkSession
    texts, n_blocks = in_blocks(docs)
    frequencies = (texts.groupBy("block").applyInArrow(_ask_frequencies(n_blocks // 2 + 1), "block long, bucket long, keys binary, counts binary")
                   .groupBy("bucket").applyInArrow(_answer_frequencies, _ANSWER))
    sets = stored(texts.groupBy("block").cogroup(frequencies.groupBy("block")).applyInArrow(_candidates, _SETS), spark)
    copies = sets.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    same = sets.filter("content is not null").select("doc_id", "content").join(copies, "content").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = (sets.filter("shingles is not null").join(copies, "content").filter("doc_id = first")
                .select("doc_id", "n_shingles", "shingles", "rare"))
    groups = connected_components(_linked(distinct, task_shingles).union(same)).withColumnRenamed("id", "doc_id")
    return sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
