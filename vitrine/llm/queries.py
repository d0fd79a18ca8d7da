"""Jobs over the stored tables ``documents`` and ``embeddings``, with digests of what the operators return.

Each job takes (spark, tables_dir).  Digests make a result comparable from run to run without storing the texts again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_pairs import decode_documents, encode_documents
from vitrine.llm.hard_negatives import mine_hard_negatives
from vitrine.llm.language import fit_languages, identified
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import KINDS, personal_spans
from vitrine.llm.prefix_trie import build_prefix_trie
from vitrine.llm.repeated_bytes import remove_repeated_bytes
from vitrine.llm.repeated_words import remove_repeated_passages
from vitrine.llm.reply_trees import format_best_paths, read_loss_text, read_turns, thread_replies
from vitrine.llm.similar_documents import group_similar_documents
from vitrine.llm.similar_vectors import group_similar_vectors
from vitrine.llm.source_mix import mix_sources, repeating_weights
from vitrine.llm.top_search import search_top


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def _in_steps(embeddings: DataFrame) -> DataFrame:
    """Usable vectors with whole-number components, in steps of 1/256: (id, label, vector)."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return embeddings.filter(usable).select(
        F.col("vec_id").alias("id"), "label", F.expr("transform(embedding, x -> cast(floor(256 * double(x)) as long))").alias("vector"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector, in steps of 1/256 per component."""
    vectors = _in_steps(_embeddings(spark, tables_dir))
    return search_top(vectors.filter("id % 50 = 0"), vectors, k=5)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of what stands there plainly, and all spans, disguised ones included."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = _documents(spark, tables_dir).select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = found.withColumn("plain", F.filter("found", lambda x: x["plain"]))
    return plain.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out to measure accuracy."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    parser = fit_languages(docs.filter("not held_out"))
    found = docs.select("doc_id", "held_out", identified(F.col("text"), parser).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return group_similar_documents(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences of 2048 tokens."""
    packed = pack_documents(_documents(spark, tables_dir), tokenizer_file(), window=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the 13-word passages of earlier documents."""
    kept = remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the 100-byte strings that occurred earlier in the corpus."""
    kept = remove_repeated_bytes(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    tokens = decode_documents(encode_documents(_documents(spark, tables_dir), tokenizer_file()), tokenizer_file())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least 0.93."""
    return group_similar_vectors(_embeddings(spark, tables_dir), cosine=0.93)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back: digests of all turns and of the trained text."""
    formatted = format_best_paths(thread_replies(conversations))
    turns = F.transform(read_turns(F.col("text")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    read = formatted.select("conv_id", turns.alias("turns"), read_loss_text(F.col("text"), F.col("loss")).alias("trained"),
                            F.length("text").cast("long").alias("formatted_chars"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def _digested_ends(ends: DataFrame) -> DataFrame:
    """One digest per node of the ids, in numeric order, of the conversations that end there: (node, ends_sha256)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for new, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if new == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = new, hashlib.sha256(b"%d" % conv_id)
            yield _digests(done)
        yield _digests([] if node is None else [(node, state.hexdigest())])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def prefix_trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared opening of the conversations: who begins with it, what lies below it, and a digest of who ends there."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(_digested_ends(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighing 5, 2 and 1 in turn."""
    docs = _documents(spark, tables_dir)
    return mix_sources(docs, repeating_weights(docs, (5, 2, 1)), share=1.5, most=2).select("doc_id", "size", "source_size", "target", "taken")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 50th vector: rows of other labels that score almost as high as its 5 best positives."""
    vectors = _in_steps(embeddings)
    return mine_hard_negatives(vectors.filter("id % 50 = 0"), vectors, positives=5, negatives=3, band=(50, 95))
