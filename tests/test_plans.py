"""Physical plans: pruned scans, pushed filters, no pairwise joins."""

import pytest

from vitrine.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_cutoff_filter_reaches_the_scan(spark, tables):
    text = plan(jobs.sales_metrics(spark, tables))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), LessThan(order_purchase_timestamp" in text


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(jobs.top_categories(spark, tables))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "product_category_name:string" in scan and "seller_id" not in scan


@pytest.mark.parametrize("name", ["build_order_item_facts", "build_order_facts", "dashboard_metrics",
                                  "seller_scorecard", "category_month_panel", "delay_features",
                                  "search_with_fallback", "allocate_forecast"])
def test_no_pairwise_joins(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["sample_positive_reviews", "best_category_by_season"])
def test_group_top_k_limits_before_the_shuffle(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_small_dimensions_are_broadcast(spark, tables):
    from pyspark.sql import functions as F

    from vitrine.operators.common import join_dimension

    facts = spark.range(100).withColumn("k", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "a"), (1, "b")], "k long, v string")
    assert "BroadcastHashJoin" in plan(join_dimension(facts, dim, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(join_dimension(facts, dim, "k", max_rows=1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
