"""Segment moves, exact late counts and quarantined export records."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import audit
from vitrine.operators.risk import count_distribution
from vitrine.plans import jobs
from vitrine.plans.catalog import Catalog
from vitrine.sources.exports import read_table


@pytest.mark.parametrize("groups", [[(5, 0.3)], [(400, 0.01), (3, 1.0), (7, 0.0)], [(30_000, 0.4), (2_000, 0.9)], [(1, 1.0)]])
def test_late_counts_are_the_exact_convolution(groups):
    exact = np.ones(1)
    for m, p in groups:
        log_choose = np.concatenate([[0.0], np.cumsum(np.log(np.arange(m, 0, -1)) - np.log(np.arange(1, m + 1)))])
        k = np.arange(m + 1)
        part = (k == m * p).astype(float) if p in (0, 1) else np.exp(log_choose + k * np.log(p) + (m - k) * np.log1p(-p))
        exact = np.convolve(exact, part)
    start, chances = count_distribution(*(np.array(x) for x in zip(*groups)))
    whole = np.zeros(max(len(exact), start + len(chances)))
    whole[start : start + len(chances)] = chances
    assert np.allclose(whole[: len(exact)], exact, atol=1e-9) and whole[len(exact):].sum() < 1e-9


def test_segment_moves_cover_everyone(spark, data_root):
    tables = f"{data_root}/sf0.01"
    moves = jobs.segment_migration(spark, tables).cache()
    facts = Catalog.for_source(spark, tables).order_facts().filter("customer_unique_id is not null")
    first = facts.groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("first"))
    for row in moves.groupBy("from_date", "to_date").agg(F.sum("n_customers").alias("n"), F.sum(F.when(F.col("from_segment").isNull(), F.col("n_customers"))).alias("new")).collect():
        before = first.filter(F.col("first") < F.lit(row["to_date"]))
        assert row["n"] == before.count() and row["new"] == before.filter(F.col("first") >= F.lit(row["from_date"])).count()
    assert {round(r[0], 6) for r in moves.groupBy("to_date", "from_segment").agg(F.sum("pct_of_segment")).select(F.col("sum(pct_of_segment)")).collect()} == {100.0}


def test_failing_records_are_set_aside(spark, data_root):
    tables = f"{data_root}/odd"
    report = {r["check_name"]: r["n_bad"] for r in jobs.audit_exports(spark, tables).collect()}
    aside = read_table(spark, Catalog.for_source(spark, tables).path("export_quarantine"))
    assert {r[0]: r[1] for r in aside.groupBy("check_name").agg(F.sum("copies")).collect()} == {k: v for k, v in report.items() if v}


def test_failing_records_are_found_once_and_stored(spark, data_root):
    cat = Catalog.for_source(spark, f"{data_root}/sf0.001")
    exports = {name: cat.raw(name) for name in audit.AUDITED}
    # Made-up faults: two lines of an order and a seller that no export has, one of them twice.
    lost = exports["order_lines"].limit(1).withColumns({"order_id": F.lit("lost"), "seller_id": F.lit("lost")})
    exports["order_lines"] = exports["order_lines"].union(lost).union(lost).union(lost.withColumn("order_item_id", F.lit(99)))
    before = {r["check_name"]: r["n_bad"] for r in audit.audit_exports({**exports, "order_lines": cat.raw("order_lines")}, cat.order_facts())[0].collect()}
    report, failing = audit.audit_exports(exports, cat.order_facts())
    more = {r["check_name"]: r["n_bad"] - before[r["check_name"]] for r in report.collect()}
    assert {name: n for name, n in more.items() if n} == {"line_without_order": 3, "line_without_seller": 3, "repeated_line": 1}
    assert failing.inputFiles() and not any("order_lines" in x for x in failing.inputFiles())
