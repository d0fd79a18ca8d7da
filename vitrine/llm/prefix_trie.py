"""Conversations as one prefix trie, to see how much work shared openings save.

Conversations are dealt by a hash of their id into shards.  A shard indexes its turns vertically: for every position
and turn, a bitset of the conversations that say it there.  The trie is walked depth first; a node's bitset, intersected
with the postings of the next position, gives its children.  Nodes of different shards are the same node if they have
the same digest of all turns so far, so counts add up over shards and no node's members are ever gathered in one place.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import stored

SHARD_TURNS = 20_000

_SHARD_NODE = ("shard long, place long, last long, parent long, node binary, depth long, chars long, n_convs long, "
               "n_children long, conv_id long, ends array<long>")
_SHARE = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_chars long")


class PrefixTrie(NamedTuple):
    """``nodes``: one row per distinct opening; ``ends``: (node, conv_id), where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(table: pa.Table) -> pa.Table:
    """The trie of one shard's turns (shard, conv_id, place, turn, chars), its nodes in depth-first order.

    ``last`` is the place of a node's last descendant.  Rows without a ``turn`` only name a conversation.
    """
    table = table.sort_by([("conv_id", "ascending"), ("place", "ascending")]).combine_chunks()
    ids, owner = np.unique(table["conv_id"].to_numpy(), return_inverse=True)
    spoken = table["turn"].is_valid().to_numpy()
    owner, turns, chars = owner[spoken], table["turn"].drop_null().to_pylist(), table["chars"].to_numpy()[spoken].tolist()
    lengths = np.bincount(owner, minlength=len(ids))
    first = np.cumsum(lengths) - lengths
    says, ended = defaultdict(int), defaultdict(int)
    for conv, depth, turn in zip(owner.tolist(), (np.arange(len(owner)) - first[owner]).tolist(), turns, strict=True):
        says[depth, turn] |= 1 << conv
    for conv, length in enumerate(lengths.tolist()):
        ended[length] |= 1 << conv
    first, ids = first.tolist(), ids.tolist()

    nodes: list[tuple] = []
    waiting = [((1 << len(ids)) - 1, 0, b"", None, 0)]
    while waiting:
        members, depth, node, parent, size = waiting.pop()
        place, n_children = len(nodes), 0
        here = members & ended[depth] if depth in ended else 0
        left = members ^ here
        while left:
            turn = first[_lowest(left)] + depth
            child = left & says[depth, turns[turn]]
            left ^= child
            n_children += 1
            waiting.append((child, depth + 1, md5(node + turns[turn]).digest(), place, chars[turn]))
        nodes.append((parent, node, depth, size, members.bit_count(), n_children, ids[_lowest(members)], _members(here, ids)))
    last = list(range(len(nodes)))
    for place in range(len(nodes) - 1, 0, -1):
        parent = nodes[place][0]
        last[parent] = max(last[parent], last[place])
    columns = dict(zip(["parent", "node", "depth", "chars", "n_convs", "n_children", "conv_id", "ends"], zip(*nodes), strict=True))
    return pa.table({"shard": np.full(len(nodes), table["shard"][0].as_py()), "place": np.arange(len(nodes)), "last": last} | {
        k: pa.array(v, {"node": pa.binary(), "ends": pa.list_(pa.int64())}.get(k, pa.int64())) for k, v in columns.items()})


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _members(bits: int, ids: list[int]) -> list[int]:
    found = []
    while bits:
        found.append(ids[_lowest(bits)])
        bits &= bits - 1
    return found


def subtree_shares(table: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes and, for each node that it counts first, one child to the node above."""
    table = table.sort_by("place").combine_chunks()
    own, smallest, chars, last, parent = (table[x].to_numpy() for x in ("conv_id", "smallest", "chars", "last", "parent"))
    parent = np.nan_to_num(parent).astype(np.int64)
    counts_it = own == smallest  # the shard that holds a node's smallest member counts the node itself
    place = np.arange(len(own))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[last + 1] - total[place]

    saved = below(chars * (table["n_convs"].to_numpy() - counts_it))
    leaves = below(counts_it & table["childless"].to_numpy(zero_copy_only=False))
    zero = np.zeros(len(own), np.int64)
    shares = pa.table({
        "node": table["node"], "depth": table["depth"], "conv_id": smallest, "parent_conv_id": pa.array(smallest[parent], mask=place == 0),
        "n_convs": table["n_convs"], "n_children": zero, "n_leaves": leaves, "saved_chars": saved})
    new = np.flatnonzero(counts_it & (place > 0))
    none, zero = pa.nulls(len(new), pa.int64()), zero[: len(new)]
    return pa.concat_tables([shares, pa.table({
        "node": table["node"].take(pa.array(parent[new])), "depth": none, "conv_id": none, "parent_conv_id": none,
        "n_convs": zero, "n_children": zero + 1, "n_leaves": zero, "saved_chars": zero})])


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all openings that the conversations in ``turns`` (conv_id, turn, role, text) have.

    A node stands for one sequence of first turns, equal in role and text; the root stands for none.  ``nodes`` holds
    (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars): a digest of the sequence, the
    smallest conversation that begins so, the same for the node above (null at the root), how many begin so, child nodes,
    and, over the node and all below it, nodes without children and the characters that need not be read again when each
    opening is read once: a node's last text times its conversations but one.

    Turns are ordered by ``turn``, null first, ties by a digest; repeated rows are turns of their own.  Null roles and
    texts count as empty, rows without a conv_id are left out, and other columns are ignored.  ``conversations`` (conv_id)
    names conversations that count even without turns.  No conversation gives no node.

    A shard holds 20,000 turns on average, as digests without their texts; a single conversation is never split.
    """
    turns = turns.filter("conv_id is not null")
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"))
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    said = said.select("conv_id", F.row_number().over(order).cast("long").alias("place"), F.col("digest").alias("turn"), "chars")
    if conversations is not None:
        said = said.union(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(0).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long")).distinct())
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(turns.count() // SHARD_TURNS + 1))
    nodes = stored(said.withColumn("shard", shard).groupBy("shard").applyInArrow(shard_nodes, _SHARD_NODE), turns.sparkSession)

    everywhere = Window.partitionBy("node")
    known = nodes.select("shard", "place", "last", "parent", "node", "depth", "chars", "n_convs", "conv_id",
                         F.min("conv_id").over(everywhere).alias("smallest"), (F.max("n_children").over(everywhere) == 0).alias("childless"))
    shares = known.groupBy("shard").applyInArrow(subtree_shares, _SHARE)
    same, added = ["conv_id", "depth", "parent_conv_id"], ["n_convs", "n_children", "n_leaves", "saved_chars"]
    merged = shares.groupBy("node").agg(*(F.max(x).alias(x) for x in same), *(F.sum(x).alias(x) for x in added))
    return PrefixTrie(merged, nodes.select("node", F.explode("ends").alias("conv_id")))
