"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns what it keeps.  ``run`` writes each stage's result to shared
storage and reads it back, so a lost executor costs at most the stage that it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import stored
from vitrine.llm.language import UNKNOWN, fit_languages, identified
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import masked
from vitrine.llm.queries import tokenizer_file
from vitrine.llm.repeated_bytes import remove_repeated_bytes
from vitrine.llm.similar_documents import group_similar_documents

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _keyed(spark: SparkSession, docs: DataFrame, repeats: bool = True) -> DataFrame:
    """The documents with a ``key`` that no two share, in the order of doc_id; rows without a doc_id come last.

    Unique ids serve as they are.  Otherwise the rows are numbered and stored, so that every later read sees the same
    keys; without ``repeats``, rows with the same doc_id and text are taken once.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    rows = docs if repeats else docs.dropDuplicates(["doc_id", "text"])
    return stored(rows.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn("key", F.monotonically_increasing_id()), spark)


def _by_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("key").alias("doc_id"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the language found in their text; those without a letter go.

    If no document is labelled, there is no language to learn: all texts with a letter stay, as ``und``.
    """
    parser = fit_languages(docs)
    readable = F.col("lang") != UNKNOWN if parser.languages else F.col("text").rlike(r"\p{L}")
    return docs.withColumn("lang", identified(F.col("text"), parser)["lang"]).filter(readable).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, once."""
    docs = _keyed(spark, docs, repeats=False)
    kept = group_similar_documents(_by_key(docs)).filter("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return docs.join(kept, "key", "left_semi").select(*COLUMNS)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the strings of 100 bytes or more that an earlier text holds."""
    docs = _keyed(spark, docs)
    kept = remove_repeated_bytes(_by_key(docs), whole_characters=True).select(F.col("doc_id").alias("key"), F.col("kept").cast("string").alias("kept"))
    return _with_text(docs.drop("text").join(kept, "key"), F.col("kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return _with_text(docs, masked(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents as pieces of sequences of 2048."""
    return pack_documents(docs, tokenizer_file(), window=2048, end_id=1)


STAGES = [
    ("language identification", keep_languages),
    ("near-copy removal", keep_one_of_similar),
    ("repeated-string removal", cut_repeated_strings),
    ("personal-data masking", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), spark)
    return docs
