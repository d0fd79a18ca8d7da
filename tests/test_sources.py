"""CSV and ZIP sources, date coercion, NaN handling and the replace-table sink."""

import io
import math
import os
import zipfile

from pyspark.sql import functions as F

from vitrine.sources import exports
from vitrine.sources.schemas import EXPORT_SCHEMAS

# Made-up review rows with a quoted line break, an embedded comma and a bad date.
CSV = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
       'review_creation_date,review_answer_timestamp\n'
       'r1,o1,5,,"Muito bom,\nrapido!",2018-01-02 00:00:00,2018-01-03 10:11:12\n'
       'r2,o2,1,titulo,"ruim ""mesmo""",N/A,2018-02-30 00:00:00\n')


def test_load_csv_with_schema(spark, scratch):
    local = scratch.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    with open(f"{local}/reviews.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV)
    schema = EXPORT_SCHEMAS["order_reviews"]
    df = exports.load_csv(spark, f"{scratch}/reviews.csv", schema)
    rows = {r["review_id"]: r for r in df.collect()}
    assert rows["r1"]["review_comment_message"] == "Muito bom,\nrapido!"
    assert rows["r2"]["review_comment_message"] == 'ruim "mesmo"'
    assert rows["r1"]["review_creation_date"] is not None
    assert rows["r2"]["review_creation_date"] is None and rows["r2"]["review_answer_timestamp"] is None


def test_load_zipped_csv(spark, scratch):
    local = scratch.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    for i in range(2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("reviews.csv", CSV.replace("r1", f"r1_{i}").replace("r2", f"r2_{i}"))
            z.writestr("other.csv", "x\n1\n")
        with open(f"{local}/part{i}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    df = exports.load_zipped_csv(spark, f"{scratch}/*.zip", "reviews.csv", EXPORT_SCHEMAS["order_reviews"])
    rows = {r["review_id"]: r for r in df.collect()}
    assert set(rows) == {"r1_0", "r2_0", "r1_1", "r2_1"}
    assert rows["r1_1"]["review_comment_message"] == "Muito bom,\nrapido!"
    assert rows["r2_0"]["review_creation_date"] is None
    assert rows["r1_0"]["review_score"] == 5


def test_coerce_and_normalize(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00", float("nan"), "x"), ("bad", 1.5, "y")],
                               "Some_Date string, v double, name string")
    out = exports.normalize_missing(exports.coerce_dates(df)).collect()
    assert exports.date_like_columns(df) == ["Some_Date"]
    assert out[0]["v"] is None and out[1]["v"] == 1.5
    assert out[1]["Some_Date"] is None and out[0]["Some_Date"] is not None


def test_replace_table_reports_counts(spark, scratch):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    r = exports.replace_table(df, f"{scratch}/t").first()
    assert (r["expected"], r["stored"], r["ok"]) == (10, 10, True)
    r = exports.replace_table(df.limit(3), f"{scratch}/t", "t").first()
    assert (r["table_name"], r["expected"], r["stored"], r["ok"]) == ("t", 3, 3, True)


def test_load_exports_keeps_every_row(spark, data_root, scratch):
    rep = {r["table_name"]: r for r in exports.load_exports(spark, f"{data_root}/odd", scratch).collect()}
    assert set(rep) == {"shop_orders", "order_lines", "order_payments", "shop_customers",
                        "catalog_products", "sellers", "category_names"}
    assert all(r["ok"] for r in rep.values())
    raw = spark.read.parquet(f"{data_root}/odd/order_lines.parquet").count()
    assert rep["order_lines"]["expected"] == raw
    assert not math.isnan(rep["order_lines"]["stored"])


def test_command_line_lists_every_job(capsys):
    from vitrine.__main__ import job_names, main

    assert "dashboard_metrics" in job_names() and "stream_revenue_by_month" in job_names()
    assert main(["list"]) == 0
    assert "dashboard_metrics" in capsys.readouterr().out


def test_stored_exports_keep_types_and_rows(spark, data_root, scratch):
    exports.load_exports(spark, f"{data_root}/odd", scratch, tables=["shop_orders", "order_lines"])
    orders = exports.read_table(spark, f"{scratch}/shop_orders")
    types = dict(orders.dtypes)
    assert all(types[c] == "timestamp_ntz" for c in exports.date_like_columns(orders))
    lines = exports.read_table(spark, f"{scratch}/order_lines")
    raw = spark.read.parquet(f"{data_root}/odd/order_lines.parquet")
    assert lines.count() == raw.count()
    assert lines.filter(F.isnan("freight_value")).count() == 0


def test_csv_exports_report_absent_files_and_read_strict_dates(spark, scratch):
    os.makedirs(f"{scratch}/in/order_reviews.zip")
    # Made-up rows: broken dates, empty and blank text, a quoted line break with outer white space.
    with open(f"{scratch}/in/shop_orders.csv", "w", encoding="utf-8", newline="") as file:
        file.write('order_id,customer_id,order_purchase_timestamp,order_approved_at,extracted_at\n'
                   'a," x ""y"", \r\n",2018-01-02T03:04:05.5,"",2018\na,"",2018-01-02,2018-13-01,\n')
    with zipfile.ZipFile(f"{scratch}/in/order_reviews.zip/1.zip", "w") as archive:
        archive.writestr("order_reviews.csv", CSV)
    spark.range(3).write.parquet(f"{scratch}/unrelated")
    exports.replace_table(spark.range(4), f"{scratch}/out/sellers")
    rows = {r[0]: tuple(r)[1:] for r in exports.load_csv_exports(spark, f"{scratch}/in", f"{scratch}/out", ["shop_orders", "order_reviews", "sellers"]).collect()}
    assert rows == {"shop_orders": (True, 2, 2, 5, True), "order_reviews": (True, 2, 2, 11, True), "sellers": (False, None, None, None, None)}
    assert exports.read_table(spark, f"{scratch}/out/sellers").count() == 4
    assert [r["customer_id"] for r in exports.read_table(spark, f"{scratch}/out/shop_orders").collect()] == [' x "y", \r\n', None]
