"""Small shared pieces: top-k with ranks and limit checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_limit(limit: int, cap: int | None = None) -> int:
    """A result limit must be at least 1; ``cap`` bounds it from above."""
    if limit is None or int(limit) < 1:
        raise ValueError(f"limit must be at least 1, got {limit!r}")
    limit = int(limit)
    return min(limit, cap) if cap is not None else limit


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task
    that holds at most k rows per input partition, so it never sorts the whole
    input; the ranks are then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked from 1.

    A ``row_number <= k`` filter is planned as a group limit that is applied
    per partition before the shuffle, so a group holding a third of the rows
    sends only k of them.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def rank_by_steps(df: DataFrame, steps: list[str], order: list[Column], group: list[str] | None = None,
                  rank_col: str = "rank") -> DataFrame:
    """Number all rows of every group from 1 by the ``steps`` columns ascending, then by ``order``.

    Rows are numbered within each step, and the sizes of the steps before it are added, so no task sorts a whole
    group.  Steps must not be null, and ``df`` must give the same values each time it is computed.
    """
    group = group or []
    earlier = Window.partitionBy(*group).orderBy(*steps).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (df.groupBy(*group, *steps).agg(F.count(F.lit(1)).alias("_size"))
             .select(*group, *steps, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_ahead")))
    within = F.row_number().over(Window.partitionBy(*group, *steps).orderBy(*order))
    return (df.withColumn("_within", within).join(ahead, [*group, *steps])
            .withColumn(rank_col, F.col("_ahead") + F.col("_within")).drop("_ahead", "_within"))


# Largest dimension projection (a key and one or two attributes) that is
# broadcast to every task; about 100 bytes a row, so some 100 MB at the bound.
MAX_BROADCAST_ROWS = 1_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension projection on ``key``.

    The dimension is counted first: up to ``max_rows`` it is broadcast, so
    the facts are not shuffled at all and a hot key (one seller on a third of
    the lines) costs nothing extra; above that the join is a shuffle join,
    where adaptive execution splits skewed partitions.
    """
    if dim.count() <= max_rows:
        return facts.join(F.broadcast(dim), key, how)
    return facts.join(dim, key, how)
