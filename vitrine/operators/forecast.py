"""Category revenue forecasting: monthly panel, state shares, growth model,
category resolution, forecast and top-down state allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.functions.money import money_sum

PANEL_START = "2017-01-01 00:00:00"
PANEL_CUTOFF = "2018-09-01 00:00:00"
MIN_SHARE = 0.005
# Name of the pooled group of small, missing and unknown categories.
POOLED = "Autres"

GROWTH_FEATURES = ["month_index", "month_of_year", "category_enc", "revenue_lag1",
                   "revenue_lag2", "revenue_roll3"]


def _window_lines(item_facts: DataFrame, start, cutoff) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return (item_facts
            .filter((ts >= F.lit(start).cast("timestamp_ntz"))
                    & (ts < F.lit(cutoff).cast("timestamp_ntz")))
            .withColumn("category", F.coalesce("product_category_name_english",
                                               "product_category_name", F.lit(POOLED))))


def category_groups(item_facts: DataFrame, start=PANEL_START, cutoff=PANEL_CUTOFF,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """Each window category with its line share, group and pooled flag."""
    counts = (_window_lines(item_facts, start, cutoff).groupBy("category")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    # Categories are few, so their total is a window over the grouped rows.
    counts = counts.withColumn("all_lines", F.sum("n_lines").over(Window.partitionBy()))
    pooled = F.col("n_lines") < F.lit(float(min_share)) * F.col("all_lines")
    return counts.select("category", "n_lines", pooled.alias("pooled"),
                         F.when(pooled, F.lit(POOLED)).otherwise(F.col("category"))
                         .alias("category_grouped"))


def grouped_lines(item_facts: DataFrame, start=PANEL_START, cutoff=PANEL_CUTOFF,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """Window lines with their category_grouped (the group map is broadcast:
    one row per category)."""
    groups = category_groups(item_facts, start, cutoff, min_share).select("category",
                                                                          "category_grouped")
    return _window_lines(item_facts, start, cutoff).join(F.broadcast(groups), "category")


def forecast_categories(item_facts: DataFrame, start=PANEL_START, cutoff=PANEL_CUTOFF,
                        min_share: float = MIN_SHARE) -> DataFrame:
    """The groups the forecast knows, coded by code-point order."""
    groups = category_groups(item_facts, start, cutoff, min_share).select("category_grouped").distinct()
    return (groups.select((F.row_number().over(Window.orderBy("category_grouped")) - 1)
                          .cast("int").alias("category_enc"), "category_grouped")
            .orderBy("category_enc"))


def category_month_panel(item_facts: DataFrame, start=PANEL_START, cutoff=PANEL_CUTOFF,
                         min_share: float = MIN_SHARE) -> DataFrame:
    """Zero-filled (category_grouped, month) revenue panel with lags and codes.

    Every group gets every month from start's month to the month before the
    cutoff; the month list is generated per group row, so no join of groups
    with a calendar is needed.
    """
    lines = grouped_lines(item_facts, start, cutoff, min_share)
    monthly = (lines.groupBy("category_grouped",
                             month_start("order_purchase_timestamp").alias("month"))
               .agg(money_sum("total_item_value").alias("rev")))
    first = F.trunc(F.to_date(F.lit(start).cast("timestamp_ntz")), "month")
    last = F.add_months(F.trunc(F.to_date(F.lit(cutoff).cast("timestamp_ntz")
                                          - F.expr("interval 1 microsecond")), "month"), 0)
    codes = forecast_categories(item_facts, start, cutoff, min_share)
    grid = codes.select("category_grouped", "category_enc",
                        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    w = Window.partitionBy("category_grouped").orderBy("month")
    d = grid.join(monthly, ["category_grouped", "month"], "left").withColumn(
        "revenue", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)))
    lag1, lag2, lag3 = (F.lag("revenue", n).over(w) for n in (1, 2, 3))
    return d.select(
        "category_grouped", "month", "revenue",
        F.months_between("month", first).cast("int").alias("month_index"),
        F.month("month").cast("int").alias("month_of_year"),
        lag1.alias("revenue_lag1"), lag2.alias("revenue_lag2"),
        ((lag1 + lag2 + lag3) / F.lit(3.0)).alias("revenue_roll3"),
        "category_enc")


def last_known(panel: DataFrame) -> DataFrame:
    """The latest month of each group."""
    return (panel.groupBy("category_grouped")
            .agg(F.max_by(F.struct(*[c for c in panel.columns if c != "category_grouped"]),
                          "month").alias("r"))
            .select("category_grouped", "r.*"))


def category_state_share(item_facts: DataFrame, start=PANEL_START, cutoff=PANEL_CUTOFF,
                         min_share: float = MIN_SHARE) -> DataFrame:
    """Each state's share of its group's window revenue (shares of a group sum to 1)."""
    lines = grouped_lines(item_facts, start, cutoff, min_share).filter(
        F.col("customer_state").isNotNull())
    pairs = (lines.groupBy("category_grouped", "customer_state")
             .agg(money_sum("total_item_value").alias("rev")))
    pairs = pairs.withColumn("group_rev", F.sum("rev").over(Window.partitionBy("category_grouped")))
    return (pairs.filter(F.col("group_rev") != 0)
            .select("category_grouped", "customer_state",
                    (F.col("rev").cast("double") / F.col("group_rev").cast("double"))
                    .alias("state_share")))


def resolve_categories(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Map requested names to a known group.

    ``groups`` is category_groups' output.  A pooled name goes to 'Autres';
    a group name (exact, case-sensitive) to itself; anything else to 'Autres'
    when that group exists, else null.
    """
    g = groups.select("category", "pooled", "category_grouped")
    known = groups.select(F.col("category_grouped").alias("g")).distinct()
    has_pooled = known.filter(F.col("g") == F.lit(POOLED)).limit(1).count() > 0
    req = requests.select("category").filter(F.col("category").isNotNull()).distinct()
    # Groups and categories number a few dozen: both lookups are broadcast.
    joined = (req.join(F.broadcast(g.filter("pooled").select("category", F.lit(True).alias("is_pooled"))),
                       "category", "left")
              .join(F.broadcast(known.withColumnRenamed("g", "category")
                                .withColumn("is_group", F.lit(True))), "category", "left"))
    grouped = (F.when(F.col("is_pooled"), F.lit(POOLED))
               .when(F.col("is_group"), F.col("category"))
               .when(F.lit(has_pooled), F.lit(POOLED)))
    return joined.select("category", grouped.alias("category_grouped"),
                         grouped.isNotNull().alias("resolved"))


def next_month_features(last: DataFrame) -> DataFrame:
    """Roll each group's last known month forward by one month."""
    return last.select(
        "category_grouped", F.col("month").alias("last_known_month"),
        F.add_months("month", 1).alias("month"),
        (F.col("month_index") + 1).cast("int").alias("month_index"),
        F.month(F.add_months("month", 1)).cast("int").alias("month_of_year"),
        "category_enc",
        F.col("revenue").alias("revenue_lag1"), F.col("revenue_lag1").alias("revenue_lag2"),
        ((F.col("revenue") + F.col("revenue_lag1") + F.col("revenue_lag2")) / F.lit(3.0))
        .alias("revenue_roll3"))


def growth_training_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with a complete feature set and lag1 > 0, labelled revenue / lag1."""
    return (panel.dropna(subset=GROWTH_FEATURES).filter(F.col("revenue_lag1") > 0)
            .withColumn("growth_ratio", F.col("revenue") / F.col("revenue_lag1")))


def growth_regressor(seed: int = 0):
    """An unfitted random forest for the growth ratio on the panel features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    return Pipeline(stages=[
        VectorAssembler(inputCols=GROWTH_FEATURES, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="growth_ratio", predictionCol="prediction",
                              numTrees=50, maxDepth=6, seed=seed)])


def fit_growth_model(panel: DataFrame, seed: int = 0, holdout_months: int = 3):
    """Random-forest regressor of the growth ratio on the six panel features.

    The latest ``holdout_months`` months are held out for evaluation, then the
    model is refitted on all rows.  Returns (model, holdout predictions).
    """
    rows = growth_training_rows(panel)
    months = rows.select("month").distinct()
    edge = months.orderBy(F.col("month").desc()).limit(holdout_months).agg(F.min("month")).first()[0]

    holdout = None
    if edge is not None:
        train = rows.filter(F.col("month") < F.lit(edge))
        test = rows.filter(F.col("month") >= F.lit(edge))
        if train.limit(1).count() > 0:
            holdout = growth_regressor(seed).fit(train).transform(test).select(
                "category_grouped", "month", "growth_ratio",
                F.col("prediction").alias("predicted_growth_ratio"))
    model = growth_regressor(seed).fit(rows)
    return model, holdout


def forecast_category_revenue(resolved: DataFrame, next_rows: DataFrame, model,
                              keep_unrounded: bool = False) -> DataFrame:
    """growth_ratio = max(prediction, 0); total = ratio x last known revenue.

    With ``keep_unrounded`` the unrounded total is kept as ``_total_unrounded``
    for the state allocation.
    """
    scored = model.transform(next_rows).select(
        "category_grouped", "last_known_month", F.col("month").alias("forecast_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("ratio"),
        F.col("revenue_lag1").alias("last_revenue"))
    # One scored row per group: a broadcast lookup for the requests.
    cols = ["category", "category_grouped", "last_known_month", "forecast_month",
            F.round(F.col("ratio"), 3).alias("growth_ratio"),
            F.round(F.col("ratio") * F.col("last_revenue"), 2).alias("predicted_revenue_total")]
    if keep_unrounded:
        cols.append((F.col("ratio") * F.col("last_revenue")).alias("_total_unrounded"))
    return (resolved.filter(F.col("category_grouped").isNotNull())
            .join(F.broadcast(scored), "category_grouped").select(*cols))


def allocate_forecast(forecast: DataFrame, shares: DataFrame, states: list[str]) -> DataFrame:
    """Split each category forecast over ``states`` by historical share (0 if absent).

    ``states`` is the list of customer states; every forecast row is expanded over it.
    """
    total = F.col("_total_unrounded" if "_total_unrounded" in forecast.columns
                  else "predicted_revenue_total")
    expanded = forecast.withColumn("state", F.explode(F.array(*[F.lit(s) for s in sorted(states)])))
    # Shares are one row per (group, state) pair; joined on both keys.
    joined = expanded.join(shares.withColumnRenamed("customer_state", "state"),
                           ["category_grouped", "state"], "left")
    share = F.coalesce(F.col("state_share"), F.lit(0.0))
    return joined.select("category", "category_grouped", "state",
                         F.round(share, 4).alias("state_share"),
                         F.col("predicted_revenue_total"),
                         F.round(total * share, 2).alias("predicted_revenue_state"))


def category_revenue_backtest(panel: DataFrame, test_start="2018-05-01", seed: int = 0) -> DataFrame:
    """Per group: revenue predicted for the months from ``test_start`` on, and its error beside that of last month's revenue.

    The growth model learns only from earlier months; without any, it predicts no growth.  A month whose lags do not
    reach back far enough counts them as 0.
    """
    edge = F.lit(test_start).cast("date")
    train = growth_training_rows(panel).filter(F.col("month") < edge)
    test = panel.filter(F.col("month") >= edge).fillna(0.0, subset=["revenue_lag1", "revenue_lag2", "revenue_roll3"])
    if train.isEmpty():
        scored = test.withColumn("prediction", F.lit(1.0))
    else:
        scored = growth_regressor(seed).fit(train).transform(test)
    last = F.col("revenue_lag1")
    months = scored.select("category_grouped", "month", "revenue", last,
                           (F.greatest("prediction", F.lit(0.0)) * last).alias("predicted"))
    by_month = F.array_sort(F.collect_list(F.struct("month", "revenue", "predicted")))
    return (months.groupBy("category_grouped")
            .agg(by_month.alias("m"), F.avg(F.abs(F.col("predicted") - F.col("revenue"))).alias("model_mae"),
                 F.avg(F.abs(last - F.col("revenue"))).alias("baseline_mae"))
            .select("category_grouped", F.col("m.revenue").alias("actual_revenue"),
                    F.col("m.predicted").alias("predicted_revenue"), "model_mae", "baseline_mae"))
