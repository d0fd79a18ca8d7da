"""Category scorecard and positive-review sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_ratio, money, pct_of_counts
from vitrine.operators.common import check_limit, top_k, top_k_per_group
from vitrine.operators.facts import scope_items, scope_orders

DEFAULT_CUTOFF = "2018-09-01 00:00:00"


def category_scorecard(item_facts: DataFrame, order_facts: DataFrame, cutoff=DEFAULT_CUTOFF,
                       limit: int = 15, unreviewed_is_bad: bool = True) -> DataFrame:
    """Per native category: volume, mean margin, freight ratio (%), mean delay
    and the share of lines whose order is badly reviewed (%).

    A line whose order has no review score counts as badly reviewed unless
    ``unreviewed_is_bad`` is False.
    """
    k = check_limit(limit)
    lines = (scope_items(item_facts, cutoff)
             .filter(F.col("product_category_name").isNotNull())
             .join(order_facts.select("order_id", "review_score"), "order_id", "left"))
    score = F.col("review_score")
    bad = (score <= 2) | score.isNull() if unreviewed_is_bad else (score <= 2)
    groups = lines.groupBy(F.col("product_category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.sum(money("estimated_margin")).alias("margin_sum"),
        F.count("estimated_margin").alias("margin_n"),
        F.avg("freight_ratio").alias("ratio_mean"),
        F.sum(F.col("delivery_delay_days").cast("decimal(20,0)")).alias("delay_sum"),
        F.count("delivery_delay_days").alias("delay_n"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad"))
    ranked = top_k(groups, [F.col("volume").desc(), F.col("category").asc()], k)
    return ranked.select(
        "rank", "category", F.col("volume").cast("bigint").alias("volume"),
        exact_ratio(F.col("margin_sum") * 100, F.col("margin_n") * 100, 2).alias("avg_margin"),
        F.round(F.lit(100.0) * F.col("ratio_mean"), 1).alias("freight_ratio_pct"),
        exact_ratio("delay_sum", "delay_n", 1).alias("avg_delay_days"),
        pct_of_counts("bad", "volume").alias("bad_reviews_pct")).orderBy("rank")


def sample_positive_reviews(reviews: DataFrame, item_facts: DataFrame, limit: int = 3,
                            seed: int = 0, category: str | None = None) -> DataFrame:
    """Per English category, a seeded sample of distinct comments scored 4 or 5.

    The sample order is the MD5 of ``"<seed>:<text>"``: reproducible, and
    independent of partitioning.  Texts are compared exactly.
    """
    k = check_limit(limit)
    cats = (item_facts.filter(F.col("product_category_name_english").isNotNull())
            .select("order_id", F.col("product_category_name_english").alias("category"))
            .distinct())
    if category is not None:
        cats = cats.filter(F.col("category") == F.lit(category))
    positive = (reviews.filter(F.col("review_score") >= 4)
                .select("order_id", F.col("review_comment_message").alias("review_text"))
                .filter(F.col("review_text").isNotNull()))
    candidates = positive.join(cats, "order_id").select("category", "review_text").distinct()
    keyed = candidates.withColumn(
        "h", F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("review_text"))))
    return (top_k_per_group(keyed, ["category"], [F.col("h").asc(), F.col("review_text").asc()], k)
            .select("category", "rank", "review_text"))


def delay_review_impact(order_facts: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Review scores of late and punctual orders per main category, and over all orders (``all_orders`` true).

    Each category is reduced to whole-number sums first; the overall row adds those up, and means, gap and
    correlation follow from them without rounding on the way.
    """
    late, delay, score = (F.col(c).cast("bigint") for c in ("is_late", "delivery_delay_days", "review_score"))
    rated = scope_orders(order_facts, cutoff).filter(late.isNotNull() & score.isNotNull())
    paired = F.when(delay.isNotNull(), score)
    sums = {"n_late": late, "n_on_time": 1 - late, "late_score": late * score, "on_time_score": (1 - late) * score,
            "n": F.when(delay.isNotNull(), 1), "x": delay, "y": paired, "xx": delay * delay, "yy": paired * paired,
            "xy": delay * paired}
    by_category = rated.groupBy("main_category").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    overall = by_category.agg(*[F.sum(k).alias(k) for k in sums])
    rows = by_category.withColumn("all_orders", F.lit(False)).unionByName(
        overall.select(F.lit(None).cast("string").alias("main_category"), "*", F.lit(True).alias("all_orders")))

    n, x, y, xx, yy, xy, n_late, n_on_time, late_score, on_time_score = (
        F.col(c).cast("decimal(38,0)") for c in ("n", "x", "y", "xx", "yy", "xy", "n_late", "n_on_time", "late_score", "on_time_score"))
    spread = (n * xx - x * x).cast("double") * (n * yy - y * y).cast("double")
    return rows.select(
        "main_category", "all_orders", F.coalesce("n_on_time", F.lit(0)).cast("bigint").alias("n_on_time"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        exact_ratio(on_time_score, n_on_time, 2).alias("avg_score_on_time"),
        exact_ratio(late_score, n_late, 2).alias("avg_score_late"),
        exact_ratio(late_score * n_on_time - on_time_score * n_late, n_late * n_on_time, 2).alias("score_gap"),
        F.when(spread > 0, F.round((n * xy - x * y).cast("double") / F.sqrt(spread), 3)).alias("correlation"))
