"""Weekly revenue and supply series and the weekly forecasting features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import week_start
from vitrine.functions.money import money_sum

WEEK_START = "2017-01-01 00:00:00"
WEEK_END = "2018-08-31 00:00:00"


def _window(df: DataFrame, start, end) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return df.filter((ts >= F.lit(start).cast("timestamp_ntz"))
                     & (ts <= F.lit(end).cast("timestamp_ntz")))


def weekly_revenue(order_facts: DataFrame, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Revenue and order count per Monday week within inclusive bounds.

    The calendar runs from the first to the last week with an order, empty
    weeks are zero-filled, then the partial first and last weeks are dropped.
    The calendar is generated from the two bounds, not joined.
    """
    weeks = (_window(order_facts, start, end)
             .groupBy(week_start("order_purchase_timestamp").alias("week"))
             .agg(money_sum("total_payment_value").alias("rev"),
                  F.count(F.lit(1)).alias("n_orders")))
    bounds = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    calendar = (bounds.filter(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week"),
                        "lo", "hi")
                .filter((F.col("week") > F.col("lo")) & (F.col("week") < F.col("hi")))
                .select("week"))
    return (calendar.join(weeks, "week", "left")
            .select("week", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue"),
                    F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"))
            .orderBy("week"))


def weekly_supply(item_facts: DataFrame, start=WEEK_START, end=WEEK_END) -> DataFrame:
    """Distinct active sellers and products per week with at least one line."""
    return (_window(item_facts, start, end)
            .groupBy(week_start("order_purchase_timestamp").alias("week"))
            .agg(F.countDistinct("seller_id").alias("n_active_sellers"),
                 F.countDistinct("product_id").alias("n_active_products"))
            .select("week", F.col("n_active_sellers").cast("bigint"),
                    F.col("n_active_products").cast("bigint"))
            .orderBy("week"))


def weekly_features(revenue: DataFrame, supply: DataFrame) -> DataFrame:
    """Lags, rolling mean, calendar flags and lagged supply per week.

    Lags count rows, not calendar gaps; the rolling mean is over the four
    previous rows and is null until all four exist.  Rows with any null are
    removed at the end; week_index keeps its value.  The windows run over
    weekly rows (about 52 a year), so one partition holds them.
    """
    w = Window.orderBy("week")
    d = revenue.join(supply, "week", "left")
    lag = {n: F.lag("revenue", n).over(w) for n in (1, 2, 3, 4)}
    roll4 = (lag[1] + lag[2] + lag[3] + lag[4]) / F.lit(4.0)
    out = d.select(
        "week", "revenue", "n_orders",
        (F.row_number().over(w) - 1).cast("int").alias("week_index"),
        F.weekofyear("week").cast("int").alias("week_of_year"),
        lag[1].alias("revenue_lag1"), lag[4].alias("revenue_lag4"), roll4.alias("revenue_roll4"),
        F.lag("n_orders", 1).over(w).alias("n_orders_lag1"),
        F.month("week").cast("int").alias("month"),
        F.when(F.month("week") == 11, 1).otherwise(0).cast("int").alias("is_black_friday_period"),
        "n_active_sellers", "n_active_products",
        F.lag("n_active_sellers", 1).over(w).alias("n_active_sellers_lag1"),
        F.lag("n_active_products", 1).over(w).alias("n_active_products_lag1"))
    return out.dropna(how="any").orderBy("week")


def weekly_revenue_models(revenue: DataFrame) -> DataFrame:
    """Per week: a regression of the following week's revenue on the mean of the latest four, learned up to that week.

    A week's model sees only pairs whose second week is over, so it is the one that could have been fitted then.
    The windows run over weekly rows (about 52 a year), so one partition holds them.
    """
    w = Window.orderBy("week")
    known = w.rowsBetween(Window.unboundedPreceding, -1)
    d = revenue.select("week", "revenue", F.avg("revenue").over(w.rowsBetween(-3, 0)).alias("level"),
                       F.lead("revenue").over(w).alias("next_revenue"),
                       (F.row_number().over(w) - 1).alias("n_earlier"))
    return d.select("*", F.regr_slope("next_revenue", "level").over(known).alias("slope"),
                    F.regr_intercept("next_revenue", "level").over(known).alias("intercept"))


def next_week_revenue(models: DataFrame, weeks: int = 13, min_earlier: int = 20) -> DataFrame:
    """The forecast of each of the latest ``weeks`` weeks for the week after it, beside what that week earned.

    ``models`` is weekly_revenue_models' output.  Weeks with fewer than ``min_earlier`` weeks before them are left
    out.  Where all levels were equal no slope exists, and the level itself is the forecast.
    """
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * F.col("level"), F.col("level"))
    return (models.filter(F.col("n_earlier") >= min_earlier).orderBy(F.col("week").desc()).limit(weeks)
            .select(F.col("week").alias("last_known_week"), F.col("revenue").alias("last_known_revenue"),
                    F.date_add("week", 7).alias("forecast_week"),
                    F.greatest(forecast, F.lit(0.0)).alias("predicted_next_week_revenue"),
                    F.col("next_revenue").alias("actual_revenue")))
