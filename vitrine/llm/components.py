"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_dir


def stored(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Write a table to a new folder on shared storage and read it back, which cuts its lineage."""
    path = new_run_dir(spark, "llm")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: (id, component).

    ``edges`` holds pairs (a, b) of long ids in any order, repeats and loops included; nodes
    without an edge to another node are left out.  Alternates two steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to its smallest neighbour.
    Each step is a minimum per node and a join, so no node's neighbours are gathered in one
    place, and the number of rounds grows with the logarithm of the graph's size.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs, before = stored(pairs, spark), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        pairs = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = pairs.union(lowest.filter("low < a")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        moved = pairs.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(moved.union(lowest).distinct(), spark)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
