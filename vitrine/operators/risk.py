"""Late-delivery risk: features, validation, label codes, a calibrated
class-balanced forest, scoring, global explanation and late-count intervals."""

from __future__ import annotations

import json
import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.operators.common import join_dimension
from vitrine.session import shared_dir


REQUIRED_FIELDS = ["total_price", "total_freight", "n_items", "n_unique_products",
                   "n_unique_sellers", "pct_same_state", "avg_product_weight_g",
                   "max_product_weight_g", "n_payment_installments_max", "has_voucher",
                   "category", "customer_state", "order_month"]
MODEL_FEATURES = ["total_price", "total_freight", "n_items", "n_unique_products",
                  "n_unique_sellers", "pct_same_state", "avg_product_weight_g",
                  "max_product_weight_g", "n_payment_installments_max", "has_voucher",
                  "category_enc", "state_enc", "order_month_num"]

TRAIN_END = "2018-05-01 00:00:00"
HOLDOUT_END = "2018-09-01 00:00:00"

# Risk bands on the unrounded calibrated probability.
HIGH, MEDIUM, LOW = "Eleve", "Modere", "Faible"
HIGH_AT, MEDIUM_AT = 0.30, 0.15

# Field values of a hypothetical order when only category, state and month are given.
WHAT_IF_DEFAULTS = {"total_price": 150.0, "total_freight": 20.0, "n_items": 1,
                    "n_unique_products": 1, "n_unique_sellers": 1, "pct_same_state": 0.5,
                    "avg_product_weight_g": 800.0, "max_product_weight_g": 800.0,
                    "n_payment_installments_max": 3, "has_voucher": 0}

CLOSED_STATUSES = ["canceled", "unavailable"]


def delay_features(order_facts: DataFrame, item_facts: DataFrame, products: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """Per order: the pre-shipment features of the risk model and is_late.

    Line and payment inputs are aggregated by order_id first; the joins are
    then on co-partitioned keys.
    """
    weights = products.select("product_id", "product_weight_g")
    lines = (join_dimension(item_facts.select("order_id", "product_id", "seller_id",
                                              "same_state_delivery"), weights, "product_id")
             .groupBy("order_id")
             .agg(F.size(F.collect_set("product_id")).alias("n_unique_products"),
                  F.size(F.collect_set("seller_id")).alias("n_unique_sellers"),
                  F.try_divide(F.sum(F.when(F.col("same_state_delivery") == 1, 1).otherwise(0))
                               .cast("double"), F.count("same_state_delivery"))
                  .alias("pct_same_state"),
                  F.avg("product_weight_g").alias("avg_product_weight_g"),
                  F.max("product_weight_g").alias("max_product_weight_g")))
    pays = (payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id")
            .agg(F.max("payment_installments").alias("n_payment_installments_max"),
                 F.max(F.when(F.col("payment_type") == "voucher", 1).otherwise(0))
                 .alias("has_voucher")))
    d = (order_facts.select("order_id", "order_purchase_timestamp", "total_price",
                            "total_freight", "n_items", "main_category", "customer_state",
                            "is_late")
         .join(lines, "order_id", "left").join(pays, "order_id", "left"))
    return d.select(
        "order_id", "order_purchase_timestamp", "total_price", "total_freight",
        F.col("n_items").cast("bigint"),
        F.col("n_unique_products").cast("bigint"), F.col("n_unique_sellers").cast("bigint"),
        "pct_same_state", "avg_product_weight_g", "max_product_weight_g",
        F.col("n_payment_installments_max").cast("bigint"),
        F.coalesce(F.col("has_voucher"), F.lit(0)).cast("int").alias("has_voucher"),
        F.col("main_category").alias("category"), "customer_state",
        F.month("order_purchase_timestamp").cast("int").alias("order_month"), "is_late")


def record_errors(df: DataFrame, required: dict[str, str]) -> Column:
    """The names of the required fields that are missing, null or not of their type."""
    flags = []
    for name, type_name in required.items():
        if name not in df.columns:
            flags.append(F.lit(name))
        else:
            flags.append(F.when(F.col(name).try_cast(type_name).isNull(), F.lit(name)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validate_records(df: DataFrame, required: dict[str, str], key: str) -> DataFrame:
    """Check required typed fields of every row.

    ``required`` maps field names, in reporting order, to Spark SQL types.  A
    field is in error when it is missing, null, or does not convert to its
    type.  Returns key, valid and errors (field names in order).
    """
    errors = record_errors(df, required)
    return df.select(key, (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


# Types of the scoring fields, as the risk model reads them.
REQUIRED_TYPES = {f: ("string" if f in ("category", "customer_state") else "double")
                  for f in REQUIRED_FIELDS}


def validate_delay_features(features: DataFrame) -> DataFrame:
    """errors: names of null required fields, in field order; valid when none."""
    return validate_records(features, REQUIRED_TYPES, "order_id")


def valid_features(features: DataFrame) -> DataFrame:
    """The rows that the model can score: every required field is there."""
    return features.filter(F.size(record_errors(features, REQUIRED_TYPES)) == 0)


def training_rows(features: DataFrame, train_end=TRAIN_END) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return valid_features(features).filter(F.col("is_late").isNotNull()
                                           & (ts < F.lit(train_end).cast("timestamp_ntz")))


def holdout_rows(features: DataFrame, train_end=TRAIN_END, holdout_end=HOLDOUT_END) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return valid_features(features).filter(
        F.col("is_late").isNotNull() & (ts >= F.lit(train_end).cast("timestamp_ntz"))
        & (ts < F.lit(holdout_end).cast("timestamp_ntz")))


def label_codes(training: DataFrame, column: str) -> DataFrame:
    """0-based code of each distinct non-null label in code-point order.

    Labels are a bounded vocabulary (categories, state codes), so ranking
    them in one window is cheap and the table is broadcast where used.
    """
    labels = training.select(F.col(column).alias("label")).filter(F.col("label").isNotNull()).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                         .cast("int").alias("code"))


def encode(df: DataFrame, column: str, codes: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the label's code, 0 for a label absent from training or null."""
    m = codes.select(F.col("label").alias(column), F.col("code").alias(out))
    return df.join(F.broadcast(m), column, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def encode_labels(features: DataFrame, category_codes: DataFrame, state_codes: DataFrame) -> DataFrame:
    enc = encode(encode(features, "category", category_codes, "category_enc"),
                 "customer_state", state_codes, "state_enc")
    return enc.select("order_id", "category", F.col("category_enc").cast("int"),
                      "customer_state", F.col("state_enc").cast("int"))


def model_input(features: DataFrame, category_codes: DataFrame, state_codes: DataFrame) -> DataFrame:
    enc = encode(encode(features, "category", category_codes, "category_enc"),
                 "customer_state", state_codes, "state_enc")
    casts = [F.col(c).cast("double").alias(c) for c in MODEL_FEATURES if c != "order_month_num"]
    return enc.select("*", *[c.alias(f"f_{n}") for c, n in zip(casts, MODEL_FEATURES)],
                      F.col("order_month").cast("double").alias("f_order_month_num"))


class DelayModel:
    """A class-balanced random forest, an isotonic calibration of its scores,
    the label codes and the feature list."""

    def __init__(self, forest, calibration, category_codes, state_codes):
        self.forest = forest
        self.calibration = calibration
        self.category_codes = category_codes
        self.state_codes = state_codes

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk_probability`` (calibrated, unrounded) to every row."""
        from pyspark.ml.functions import vector_to_array

        x = model_input(features, self.category_codes, self.state_codes)
        raw = self.forest.transform(x).withColumn(
            "raw_score", vector_to_array("probability")[1])
        cal = self.calibration.transform(raw)
        return cal.withColumn("risk_probability",
                              F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)))

    def importances(self) -> list[float]:
        return [float(v) for v in self.forest.stages[-1].featureImportances.toArray()]

    def save(self, path: str) -> None:
        spark = self.category_codes.sparkSession
        self.forest.save(f"{path}/forest")
        self.calibration.save(f"{path}/calibration")
        self.category_codes.write.mode("errorifexists").parquet(f"{path}/category_codes")
        self.state_codes.write.mode("errorifexists").parquet(f"{path}/state_codes")
        spark.createDataFrame([(json.dumps(MODEL_FEATURES),)], "features string") \
            .write.mode("errorifexists").json(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        from pyspark.ml import PipelineModel
        from pyspark.ml.regression import IsotonicRegressionModel

        return cls(PipelineModel.load(f"{path}/forest"),
                   IsotonicRegressionModel.load(f"{path}/calibration"),
                   spark.read.parquet(f"{path}/category_codes"),
                   spark.read.parquet(f"{path}/state_codes"))


def fit_delay_model(features: DataFrame, seed: int = 0, calibration_share: float = 0.25,
                    train_end=TRAIN_END) -> DelayModel:
    """Fit the forest on class-weighted training rows and calibrate it.

    The training rows are split by a hash of order_id: the forest learns from
    one part with weights that give both classes equal total weight, and an
    isotonic regression maps its scores to late shares on the other part,
    unweighted, so probabilities are calibrated to real frequencies.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import IsotonicRegression

    train = training_rows(features, train_end)
    # Every pass of the fit looks the codes up: find them once and keep them in the shared checkpoint folder.
    shared_dir(features.sparkSession)
    category_codes = label_codes(train, "category").checkpoint()
    state_codes = label_codes(train, "customer_state").checkpoint()
    x = model_input(train, category_codes, state_codes).withColumn(
        "label", F.col("is_late").cast("double"))
    bucket = (F.abs(F.xxhash64(F.lit(seed), "order_id")) % 1000) / 1000.0
    fit_part = x.filter(bucket >= calibration_share)
    cal_part = x.filter(bucket < calibration_share)
    counts = {int(r["label"]): int(r["n"]) for r in fit_part.groupBy("label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w_pos = total / (2.0 * max(counts.get(1, 0), 1))
    w_neg = total / (2.0 * max(counts.get(0, 0), 1))
    fit_part = fit_part.withColumn("weight", F.when(F.col("label") == 1, w_pos).otherwise(w_neg))
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=[f"f_{n}" for n in MODEL_FEATURES], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                               numTrees=60, maxDepth=8, minInstancesPerNode=5, maxBins=64,
                               predictionCol="forest_prediction", seed=seed)]).fit(fit_part)
    scored = forest.transform(cal_part).withColumn("raw_score", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw_score", labelCol="label",
                                     predictionCol="calibrated").fit(scored)
    return DelayModel(forest, calibration, category_codes, state_codes)


def risk_level(p) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p >= HIGH_AT, F.lit(HIGH)).when(p >= MEDIUM_AT, F.lit(MEDIUM)).otherwise(F.lit(LOW))


def holdout_predictions(features: DataFrame, model: DelayModel) -> DataFrame:
    return model.score(holdout_rows(features)).select(
        "order_id", F.col("is_late").cast("int"), "risk_probability")


def monitor_delay_model(features: DataFrame, model: DelayModel, start=TRAIN_END, cutoff=HOLDOUT_END) -> DataFrame:
    """Per purchase month: the share of late orders, the share that the model predicted, and how well it ranks them.

    ``auc`` is the chance that a late order has a higher probability than a punctual one, equal ones counting half.
    Orders are counted per distinct probability first; calibration leaves few of those, so a month is a short list.
    """
    known = model.score(holdout_rows(features, start, cutoff)).select(
        month_start("order_purchase_timestamp").alias("month"), F.col("risk_probability").alias("p"),
        F.col("is_late").cast("bigint").alias("late"))
    steps = known.groupBy("month", "p").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    lower = Window.partitionBy("month").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    on_time = F.col("n") - F.col("late")
    wins = F.col("late") * (F.coalesce(F.sum(on_time).over(lower), F.lit(0)) + on_time / 2)
    months = steps.withColumn("wins", wins).groupBy("month").agg(
        F.sum("n").alias("n_orders"), F.sum("late").alias("late"), F.sum(F.col("p") * F.col("n")).alias("expected"),
        F.sum("wins").alias("wins"))
    n, late = F.col("n_orders"), F.col("late")
    return months.select("month", "n_orders", (100.0 * late / n).alias("late_pct"),
                         (100.0 * F.col("expected") / n).alias("predicted_late_pct"),
                         F.try_divide(F.col("wins"), late.cast("double") * (n - late)).alias("auc"))


def delay_top_factors(model: DelayModel, k: int = 3) -> list[str]:
    """The k most important features; a tie keeps feature-list order."""
    imp = model.importances()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    return [MODEL_FEATURES[i] for i in order[:k]]


def open_orders(current_orders: DataFrame) -> DataFrame:
    """Current orders not yet delivered and not canceled or unavailable."""
    return current_orders.filter(F.col("order_delivered_customer_date").isNull()
                                 & ~F.col("order_status").isin(*CLOSED_STATUSES))


def score_delay_risk(features: DataFrame, current_orders: DataFrame, model: DelayModel,
                     top_factors: list[str]) -> DataFrame:
    """Score every open order with valid features: probability, band, factors."""
    todo = valid_features(features).join(open_orders(current_orders).select("order_id"),
                                         "order_id", "left_semi")
    p = F.col("risk_probability")
    return model.score(todo).select(
        "order_id", F.round(p, 3).alias("risk_probability"), risk_level(p).alias("risk_level"),
        F.lit(True).alias("probability_calibrated"),
        F.array(*[F.lit(f) for f in top_factors]).alias("top_factors"))


def what_if_delay_risk(features: DataFrame, model: DelayModel, order_month: int = 11) -> DataFrame:
    """Risk of a default order for every (category, state) pair seen in training.

    The two label vocabularies are those of the fitted model: the catalogue's
    categories and the customer states.
    """
    spark = features.sparkSession
    cats = [r["label"] for r in model.category_codes.select("label").collect()]
    states = [r["label"] for r in model.state_codes.select("label").collect()]
    base = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in sorted(cats)])).alias("category"))
    grid = base.select("category",
                       F.explode(F.array(*[F.lit(s) for s in sorted(states)])).alias("customer_state"))
    rows = grid.select("category", "customer_state",
                       F.lit(int(order_month)).cast("int").alias("order_month"),
                       F.lit("what-if").alias("order_id"),
                       *[F.lit(v).alias(k) for k, v in WHAT_IF_DEFAULTS.items()])
    p = F.col("risk_probability")
    return model.score(rows).select("category", "customer_state", "order_month",
                                    F.round(p, 3).alias("risk_probability"),
                                    risk_level(p).alias("risk_level"))


def stand_in_probabilities(order_facts: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Open orders with p = their state's historical late share (overall share
    when the state has no known outcome)."""
    known = order_facts.filter(F.col("is_late").isNotNull())
    by_state = known.groupBy("customer_state").agg(F.avg("is_late").alias("p_state"))
    overall = known.agg(F.avg("is_late").alias("p")).first()["p"]
    overall = float(overall) if overall is not None else 0.0
    batch = (open_orders(current_orders).select("order_id")
             .join(order_facts.select("order_id", "customer_state"), "order_id", "left"))
    # One row per state: a broadcast lookup.
    return (batch.join(F.broadcast(by_state), "customer_state", "left")
            .select("order_id", "customer_state",
                    F.coalesce(F.col("p_state"), F.lit(overall)).alias("p")))


PROBABILITY_BINS = 10_000


def clamp_trials(n: int) -> int:
    return max(1000, min(20000, int(n)))


def count_distribution(m: np.ndarray, p: np.ndarray) -> tuple[int, np.ndarray]:
    """Distribution of the number of successes in ``m[i]`` independent trials of probability ``p[i]`` for every i.

    Returns the smallest count looked at and the probabilities from there on.  The distribution of a sum is the convolution
    of its parts, a product of their Fourier transforms.  A window of 20 standard deviations around the mean is enough:
    all beyond it together is less likely than 1e-20.
    """
    n, mean, sd = int(m.sum()), float((m * p).sum()), math.sqrt(float((m * p * (1 - p)).sum()))
    size = 1 << (min(n + 1, math.ceil(20 * sd) + 64) - 1).bit_length()
    turn = np.exp(-2j * np.pi * np.arange(size // 2 + 1) / size)
    product = np.ones(len(turn), complex)
    for count, chance in zip(m.tolist(), p.tolist()):
        product *= (1 - chance + chance * turn) ** count
    wrapped = np.maximum(np.fft.irfft(product, size), 0)
    start = 0 if size > n else max(0, int(mean) - size // 2)
    return start, np.roll(wrapped, -(start % size))


def late_count_interval(scored: DataFrame, by: list[str], n_trials: int | None = None,
                        seed: int = 0, p_col: str = "p") -> DataFrame:
    """Spread of the number of late orders per group: its mean probability and 10, 50 and 90 % quantiles.

    Orders are late independently, each with its own probability.  They are first counted per (group, probability bin), a
    map-side aggregate with 10,000 bins, so a group sends at most 10,001 rows to its task however many orders it has.  A
    bin stands for its mean probability: the expected count stays exact, the variance changes by at most n x 1e-8.

    The quantiles are those of the exact distribution of the bins' counts; with ``n_trials``, clamped to 1,000..20,000,
    they are estimated from as many simulated batches instead.
    """
    p = F.least(F.greatest(F.col(p_col), F.lit(0.0)), F.lit(1.0))
    buckets = (scored.select(*by, p.alias("_p"))
               .groupBy(*by, F.floor(F.col("_p") * PROBABILITY_BINS).alias("_bin"))
               .agg(F.count(F.lit(1)).alias("m"), F.avg("_p").alias("p")))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*by).schema.fields]
                       + ["n_orders_in_batch bigint", "avg_probability_pct double",
                          "p10 bigint", "median bigint", "p90 bigint"])

    def interval(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bin")
        m, p = pdf["m"].to_numpy(np.int64), pdf["p"].to_numpy(float)
        if n_trials is None:
            start, chances = count_distribution(m, p)
            found = start + np.searchsorted(np.cumsum(chances), [0.1 - 1e-12, 0.5 - 1e-12, 0.9 - 1e-12])
        else:
            trials = clamp_trials(n_trials)
            key = "|".join(str(pdf[c].iloc[0]) for c in by)
            rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, zlib.crc32(key.encode("utf-8"))])
            late = np.sort(sum(rng.binomial(mi, pi, size=trials) for mi, pi in zip(m, p)))
            found = [late[math.ceil(level * trials) - 1] for level in (0.1, 0.5, 0.9)]
        return pd.DataFrame({c: [pdf[c].iloc[0]] for c in by} | {
            "n_orders_in_batch": [int(m.sum())], "avg_probability_pct": [float(np.round(100 * (m * p).sum() / m.sum(), 10))]}
            | {name: [int(x)] for name, x in zip(("p10", "median", "p90"), found)})

    out = buckets.groupBy(*by).applyInPandas(interval, schema=schema)
    return out.withColumn("avg_probability_pct", F.round(F.col("avg_probability_pct"), 1))


# Standard normal quantiles for the 10th and 90th percentiles.
Z90 = 1.2815515655446004


def late_count_interval_normal(scored: DataFrame, by: list[str], p_col: str = "p") -> DataFrame:
    """Closed-form interval: mean sum(p), sd sqrt(sum p(1-p)), normal quantiles
    truncated to integers within 0..n."""
    p = F.col(p_col)
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_orders_in_batch"),
                                  F.sum(p).alias("mean_late"),
                                  F.sqrt(F.sum(p * (F.lit(1.0) - p))).alias("sd_late"))

    def q(z):
        v = F.floor(F.col("mean_late") + F.lit(z) * F.col("sd_late"))
        return F.least(F.greatest(v, F.lit(0)), F.col("n_orders_in_batch")).cast("bigint")

    return agg.select(*by, F.col("n_orders_in_batch").cast("bigint"), "mean_late", "sd_late",
                      q(-Z90).alias("p10"), q(0.0).alias("median"), q(Z90).alias("p90"))
