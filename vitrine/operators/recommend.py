"""Products that the same people buy, as recommendations for a product's page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.common import check_limit, join_dimension, top_k_per_group

# People who bought more products than this are compared by groups of products, not pair by pair.
BUSY_PRODUCTS = 500


def purchases(lines: DataFrame, current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each (customer_unique_id, product_id) once, over all lines with an order and a known customer."""
    pairs = lines.select("order_id", "product_id").distinct()
    people = customers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return (pairs.join(current_orders.select("order_id", "customer_id"), "order_id").join(people, "customer_id")
            .select("customer_unique_id", "product_id").distinct())


def _similarity(shared: Column, one: Column, other: Column) -> Column:
    return shared / (one + other - shared)


def _shared_by_few(bought: DataFrame) -> DataFrame:
    """(product_id, n, other, other_n, shared) for both directions of every pair that one of these people bought."""
    other = bought.select("customer_unique_id", F.col("product_id").alias("other"), F.col("n").alias("other_n"))
    pairs = (bought.join(other, "customer_unique_id").filter(F.col("product_id") < F.col("other"))
             .groupBy("product_id", "n", "other", "other_n").agg(F.count(F.lit(1)).alias("shared")))
    turned = pairs.select(F.col("other").alias("product_id"), F.col("other_n").alias("n"), F.col("product_id").alias("other"),
                          F.col("n").alias("other_n"), "shared")
    return pairs.unionByName(turned)


def _with_busy_people(pairs: DataFrame, bought: DataFrame, k: int, min_people: int) -> DataFrame:
    """Add what busy people bought together to ``pairs``, without listing all pairs of their products.

    Products with the same busy buyers and the same number of buyers form a kind.  For busy people alone, all products
    of a kind have the same partners, so partners are ranked once per kind: its best k + 1 hold the best k of each
    product.  Pairs that others bought too get the busy people's count of their two kinds.
    """
    kinds = (bought.groupBy("product_id", "n").agg(F.array_sort(F.collect_list("customer_unique_id")).alias("people"))
             .withColumn("kind", F.sha2(F.concat_ws("\n", F.col("n").cast("string"), "people"), 256)))
    by_kind = kinds.groupBy("kind", "n").agg(F.first("people").alias("people"))
    members = by_kind.select("kind", "n", F.explode("people").alias("person"))
    both = (members.join(members.select("person", F.col("kind").alias("other_kind"), F.col("n").alias("other_n")), "person")
            .groupBy("kind", "n", "other_kind", "other_n").agg(F.count(F.lit(1)).alias("busy")))
    kind_of = kinds.select("product_id", "kind")

    counted = (pairs.join(kind_of, "product_id", "left")
               .join(kind_of.select(F.col("product_id").alias("other"), F.col("kind").alias("other_kind")), "other", "left")
               .join(both.select("kind", "other_kind", "busy"), ["kind", "other_kind"], "left")
               .withColumn("shared", F.col("shared") + F.coalesce("busy", F.lit(0)))
               .select("product_id", "n", "other", "other_n", "shared"))

    first = top_k_per_group(kind_of, ["kind"], [F.col("product_id").asc()], k + 1, "_place")
    partners = (both.filter(F.col("busy") >= min_people)
                .join(first.select(F.col("kind").alias("other_kind"), F.col("product_id").alias("other")), "other_kind"))
    order = [_similarity(F.col("busy"), F.col("n"), F.col("other_n")).desc(), F.col("busy").desc(), F.col("other").asc()]
    best = top_k_per_group(partners, ["kind"], order, k + 1, "_place")
    alone = (kind_of.join(best, "kind").filter(F.col("product_id") != F.col("other"))
             .select("product_id", "n", "other", "other_n", F.col("busy").alias("shared")))
    return counted.unionByName(alone).groupBy("product_id", "n", "other", "other_n").agg(F.max("shared").alias("shared"))


def bought_together(bought: DataFrame, k: int = 5, min_people: int = 2, busy_products: int = BUSY_PRODUCTS) -> DataFrame:
    """The ``k`` products that share most buyers with each product, as a part of all who bought either.

    ``bought`` comes from purchases.  Only pairs that at least ``min_people`` people bought count, so products with
    fewer buyers are dropped before any pair is made.  Ties go to more shared buyers, then to the smaller product_id.
    ``busy_products`` bounds the pairs that one person gives rise to; it changes the work, not the result.
    """
    k, min_people = check_limit(k), check_limit(min_people)
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_people)
    bought = join_dimension(bought, sizes, "product_id", "inner")
    busy = (bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("products"))
            .filter(F.col("products") > busy_products).select("customer_unique_id"))
    if busy.isEmpty():
        pairs = _shared_by_few(bought)
    else:
        pairs = _with_busy_people(_shared_by_few(bought.join(busy, "customer_unique_id", "left_anti")),
                                  bought.join(busy, "customer_unique_id", "left_semi"), k, min_people)
    scored = pairs.filter(F.col("shared") >= min_people).withColumn(
        "similarity", _similarity(F.col("shared"), F.col("n"), F.col("other_n")))
    ranked = top_k_per_group(scored, ["product_id"], [F.col("similarity").desc(), F.col("shared").desc(), F.col("other").asc()], k)
    return ranked.select("product_id", "rank", F.col("other").alias("related_product_id"), F.col("shared").alias("n_people"), "similarity")
