"""Mixing sources to target weights.

Texts are cut into blocks of equally many words.  Sainte-Laguë's method, which gives each next block to the highest
quotient of votes to odd numbers, turns the sources' targets into whole numbers of blocks and splits those over the
shards of a source.  Every shard then draws its number of blocks at random, from a seed.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import stored
from vitrine.operators.common import join_dimension, rank_by_steps

BLOCK = 64
SHARD_WORDS = 2_000_000
BLANKS = " \t\n\x0b\x0c\r"


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weights for all sources of ``docs``, dealt in turn by the code points of their names, null last: (source, weight)."""
    names = docs.groupBy("source").agg(F.lit(1).alias("one")).select(
        "source", F.col("source").isNull().alias("unnamed"), F.coalesce(F.substring("source", 1, 2), F.lit("")).alias("start"))
    place = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return rank_by_steps(names, ["unnamed", "start"], ["source"]).select(
        "source", F.get(F.array(*map(F.lit, map(float, weights))), place).alias("weight"))


def limited_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to (source_size, weight, ...): ``share`` of all sizes by weight, none above ``most`` times its own size.

    What a limited source leaves is shared again by weight.  Each round is one aggregate over the sources.
    """
    limit, words = F.col("source_size") * most, sources.agg(F.sum("source_size")).first()[0] or 0
    level = before = 0.0
    while True:
        full = limit <= F.col("weight") * level
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        level = (words * share - (taken or 0)) / weight
        if level <= before:
            break
        before = level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level) if weight else limit.cast("double"))


def apportioned(claims: DataFrame, group: list[str], key: list[str]) -> DataFrame:
    """Sainte-Laguë: deal each group's ``seats`` over its rows by ``votes``, ties by ``key``; adds ``won``.

    A row's k-th seat costs votes / (2k - 1), and the highest quotients win.  All seats that surely lie above the last
    winner are counted by one division, so only about one quotient per row is ranked.
    """
    own = Window.partitionBy(*group)
    part = F.coalesce(F.try_divide(F.col("votes"), F.sum("votes").over(own)), F.lit(0.0))
    spare = F.count(F.lit(1)).over(own) / 2 + 1
    claims = claims.withColumns({"surely": F.floor(F.greatest(F.col("seats") - spare, F.lit(0.0)) * part + 0.5),
                                 "perhaps": F.ceil((F.col("seats") + spare) * part + 0.5)})
    claims = claims.withColumn("open", F.col("seats") - F.sum("surely").over(own))
    seat = F.explode(F.sequence(F.col("surely") + 1, F.greatest("perhaps", F.col("surely") + 1))).alias("seat")
    quotient = (F.col("votes") / (2 * F.col("seat") - 1)).desc()
    more = (claims.filter("votes > 0 and open > 0").select(*group, *key, "votes", "open", seat)
            .withColumn("place", F.row_number().over(own.orderBy(quotient, *key))).filter("place <= open")
            .groupBy(*group, *key).agg(F.count("*").alias("more")))
    return claims.join(more, [*group, *key], "left").withColumn("won", F.col("surely") + F.coalesce("more", F.lit(0))).drop(
        "surely", "perhaps", "open", "more")


def _words(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), BLANKS, "")).cast("long")


def _draw(table: pa.Table, block: int, most: int, seed: int) -> pa.Table:
    """The words that one shard takes: its documents in random order, ``most`` times over, cut into blocks, some of them drawn."""
    table = table.sort_by([("lot", "ascending"), ("doc_id", "ascending"), ("size", "ascending")]).combine_chunks()
    size = table["size"].to_numpy()
    ends = np.cumsum(np.tile(size, most))
    words, blocks = int(ends[-1]), table["blocks"][0].as_py()  # null: all
    n_blocks = -(-words // block)
    key = blake2b(repr((seed, table["name"][0].as_py(), table["shard"][0].as_py())).encode(), digest_size=8)
    drawn = np.zeros(n_blocks, bool)
    if blocks is None or blocks >= n_blocks:
        drawn[:] = True
    else:  # the last block may be short, so it is drawn only with all others
        drawn[np.random.default_rng(int.from_bytes(key.digest())).permutation(n_blocks - 1)[:blocks]] = True
    edge = np.diff(drawn.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edge > 0) * block, np.minimum(np.flatnonzero(edge < 0) * block, words)
    # Cut the drawn runs where documents end; each part then lies in one document.
    cuts = np.unique(np.concatenate([first, last, ends]))
    starts = np.concatenate([[0], cuts[:-1]])
    run = np.searchsorted(first, starts, side="right") - 1
    taken = (run >= 0) & (starts < (last[run] if len(last) else 0)) & (cuts > starts)
    starts, stops = starts[taken], cuts[taken]
    doc = np.searchsorted(ends, starts, side="right")
    before = (ends - np.tile(size, most))[doc]
    doc, order = doc % len(size), np.argsort(doc % len(size), kind="stable")
    parts = pa.StructArray.from_arrays([pa.array((starts - before)[order]), pa.array((stops - before)[order])], names=["start", "end"])
    per_doc = np.bincount(doc, minlength=len(size))
    offsets = np.concatenate([[0], np.cumsum(per_doc)]).astype(np.int32)
    total = np.bincount(doc, weights=stops - starts, minlength=len(size)).astype(np.int64)
    return pa.table({"doc_id": table["doc_id"], "size": table["size"], "source": table["source"], "source_size": table["source_size"],
                     "target": table["target"], "taken": total, "parts": pa.ListArray.from_arrays(pa.array(offsets), parts)})


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Choose from each source about as many words as its weight asks for.

    ``docs`` needs (doc_id, text, source), ``weights`` (source, weight) with a positive weight for every source, null being a
    source of its own; other columns are ignored.  The mix holds ``share`` times all words.  No source gives more than
    ``most`` times its words, and what it leaves goes to the others by weight.

    Returns one row per document: (doc_id, size, source, source_size, target, taken, parts).  ``size`` counts its words, runs
    of characters other than ASCII white space; ``target`` is the source's; ``parts`` are the word positions (start, end) to
    take, up to ``most`` times each, ``taken`` words in all.  A source's words differ from its target by less than two
    blocks of ``block`` words.  The same rows and seed give the same mix.  Null texts have no words; rows that repeat a
    doc_id count one by one.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("."), "source"), F.lit(""))  # a key that is never null
    size = F.coalesce(_words(F.col("text")), F.lit(0))
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", name.alias("name"), size.alias("size")), spark)
    sources = sized.groupBy("name").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).join(
        weights.select(name.alias("name"), F.col("weight").cast("double").alias("weight")), "name")
    sources = stored(limited_targets(stored(sources, spark), share, most), spark)

    # Sources that give all they may take every block; the others compete for the rest.
    open_sources = sources.filter(F.col("target") < F.col("source_size") * most)
    seats = round((open_sources.agg(F.sum("target")).first()[0] or 0) / block)
    won = apportioned(open_sources.select(F.lit(0).alias("all"), "name", F.col("target").alias("votes"), F.lit(seats).cast("long").alias("seats")),
                      ["all"], ["name"])
    sources = stored(sources.join(won.select("name", F.col("won").alias("seats")), "name", "left").drop("weight"), spark)

    shard = F.pmod(F.xxhash64("doc_id", "size"), F.floor((F.col("source_size") + F.col("rows")) / SHARD_WORDS) + 1)
    dealt = join_dimension(sized, sources, "name").withColumn("shard", shard)
    shards = dealt.groupBy("name", "shard").agg(F.sum("size").cast("double").alias("votes"), F.first("seats").alias("seats"))
    split = apportioned(shards.filter("seats is not null"), ["name"], ["shard"]).select("name", "shard", F.col("won").alias("blocks"))
    dealt = dealt.drop("seats", "rows").join(split, ["name", "shard"], "left").withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))

    def draw(table: pa.Table) -> pa.Table:
        return _draw(table, block, most, seed)

    return dealt.groupBy("name", "shard").applyInArrow(
        draw, "doc_id long, size long, source string, source_size long, target double, taken long, parts array<struct<start: long, end: long>>")
