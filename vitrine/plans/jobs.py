"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the marketplace exports as
``<name>.parquet``.  Derived tables shared between jobs (current orders, line
and order facts, imported reviews, models) come from the folder's ``Catalog``,
which builds and stores each of them once per application.  Dashboard, sales and
product jobs pass further keywords (region, start, cutoff, limit, ...) on to their operator.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import approx, audit, upsert
from vitrine.operators import customers as cust
from vitrine.operators import facts, kpi, outlook, products, sales
from vitrine.operators import forecast as fc
from vitrine.operators import recommend
from vitrine.operators import retrieval as rt
from vitrine.operators import risk as rk
from vitrine.operators import themes
from vitrine.operators import timeseries as ts
from vitrine.plans.catalog import Catalog
from vitrine.sources import reviews as review_source
from vitrine.streaming import jobs as streams
from vitrine.sources.exports import load_exports as store_exports
from vitrine.sources.exports import read_table, replace_table


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog.for_source(spark, tables_dir)


# Sources and facts ---------------------------------------------------------

def load_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven raw exports and compare stored with read row counts."""
    cat = _cat(spark, tables_dir)
    return store_exports(spark, tables_dir, cat.path("exports"))


def import_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import reviews (one per review_id, real text only), replace the stored table."""
    cat = _cat(spark, tables_dir)
    kept = review_source.clean_reviews(cat.raw("order_reviews"))
    path = cat.path("imported_reviews")
    report = replace_table(kept, path, "order_reviews").first()
    if not report["ok"]:
        raise RuntimeError(f"stored review rows differ: {report}")
    return read_table(spark, path)


def parse_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review export row for row with its two text dates parsed (bad values null)."""
    return review_source.parse_review_dates(_cat(spark, tables_dir).raw("order_reviews"))


def build_order_item_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order-line fact table."""
    return _cat(spark, tables_dir).item_facts()


def build_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order fact table."""
    return _cat(spark, tables_dir).order_facts()


def scope_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts in the default dashboard scope (purchased before the cutoff)."""
    return facts.scope_orders(_cat(spark, tables_dir).order_facts())


# Dashboard KPIs ------------------------------------------------------------

def kpi_summary(spark, tables_dir, **options):
    """Orders, revenue and average order value over all orders."""
    return kpi.kpi_summary(_cat(spark, tables_dir).order_facts(), **options)


def revenue_by_month(spark, tables_dir, **options):
    """Revenue per purchase month over all orders."""
    return kpi.revenue_by_month(_cat(spark, tables_dir).order_facts(), **options)


def revenue_last_week(spark, tables_dir, **options):
    """Revenue and orders of the latest week with orders before the cutoff."""
    return kpi.revenue_last_week(_cat(spark, tables_dir).order_facts(), **options)


def revenue_weeks_ago(spark, tables_dir, **options):
    """Revenue and orders of the n-th latest non-empty week, n = 0..104."""
    return kpi.revenue_weeks_ago(_cat(spark, tables_dir).order_facts(), **options)


def executive_metrics(spark, tables_dir, **options):
    """Scoped GMV, on-time rate, average review score and freight ratio."""
    return kpi.executive_metrics(_cat(spark, tables_dir).order_facts(), **options)


def month_over_month(spark, tables_dir, **options):
    """Revenue and on-time change between the two latest months with orders."""
    return kpi.month_over_month(_cat(spark, tables_dir).order_facts(), **options)


def dashboard_metrics(spark, tables_dir, **options):
    """The dashboard row: scoped KPIs with their month-over-month trends."""
    return kpi.dashboard_metrics(_cat(spark, tables_dir).order_facts(), **options)


def executive_metrics_by_state(spark, tables_dir, **options):
    """The scoped KPIs of every customer state in one pass."""
    return kpi.executive_metrics_by_state(_cat(spark, tables_dir).order_facts(), **options)


def risk_orders(spark, tables_dir, **options):
    """Late orders in scope, worst delay first (50 rows)."""
    return kpi.risk_orders(_cat(spark, tables_dir).order_facts(), **options)


def top_categories(spark, tables_dir, **options):
    """Top ten native categories by price plus freight."""
    return kpi.top_categories(_cat(spark, tables_dir).item_facts(), **options)


# Sales and products --------------------------------------------------------

def sales_metrics(spark, tables_dir, **options):
    """Margin, freight ratio and same-state share of lines before the cutoff."""
    return sales.sales_metrics(_cat(spark, tables_dir).item_facts(), **options)


def revenue_by_state(spark, tables_dir, **options):
    """Top ten customer states by line revenue before the cutoff."""
    return sales.revenue_by_state(_cat(spark, tables_dir).item_facts(), **options)


def top_sellers(spark, tables_dir, **options):
    """Top ten sellers by line revenue before the cutoff."""
    return sales.top_sellers(_cat(spark, tables_dir).item_facts(), **options)


def best_category_by_season(spark, tables_dir, **options):
    """Best English category of each southern season."""
    return sales.best_category_by_season(_cat(spark, tables_dir).item_facts(), **options)


def seller_scorecard(spark, tables_dir, **options):
    """Per-seller volume, revenue, late share and review score."""
    cat = _cat(spark, tables_dir)
    return sales.seller_scorecard(cat.item_facts(), cat.order_facts(), **options)


def seller_delay_ranking(spark, tables_dir, **options):
    """Sellers with at least 20 deliveries by their share of late ones."""
    cat = _cat(spark, tables_dir)
    return sales.seller_delay_ranking(cat.item_facts(), cat.order_facts(), **options)


def category_scorecard(spark, tables_dir, **options):
    """The fifteen busiest native categories with margin, freight, delay and bad-review share."""
    cat = _cat(spark, tables_dir)
    return products.category_scorecard(cat.item_facts(), cat.order_facts(), **options)


def delay_review_impact(spark, tables_dir, **options):
    """Review scores of late and punctual orders per category and overall."""
    return products.delay_review_impact(_cat(spark, tables_dir).order_facts(), **options)


def sample_positive_reviews(spark, tables_dir, **options):
    """Three seeded positive comments per English category."""
    cat = _cat(spark, tables_dir)
    return products.sample_positive_reviews(cat.reviews(), cat.item_facts(), **options)


def bought_together(spark, tables_dir, **options):
    """The five products most often bought by the same people, for every product."""
    cat = _cat(spark, tables_dir)
    bought = cat.stored("purchases", lambda: recommend.purchases(
        cat.raw("order_lines"), cat.current_orders(), cat.raw("shop_customers")))
    return recommend.bought_together(bought, **options)


# Customers and segments ----------------------------------------------------


SEGMENT_AS_OF = "2018-09-01 00:00:00"
PROFILE_AS_OF = "2018-10-01 00:00:00"


def customers_by_state(spark, tables_dir):
    """Top ten states by customer records with their share."""
    return cust.customers_by_state(_cat(spark, tables_dir).raw("shop_customers"))


def rfm(spark, tables_dir):
    """Recency, frequency and monetary value per person (as of 2018-09-01)."""
    return _rfm(_cat(spark, tables_dir), SEGMENT_AS_OF)


def _rfm(cat: Catalog, as_of: str) -> DataFrame:
    return cat.stored(f"rfm_{as_of[:10]}", lambda: cust.rfm(cat.order_facts(), as_of))


def _segment_model(cat: Catalog) -> cust.SegmentModel:
    def build(path):
        model = cust.fit_segment_model(_rfm(cat, SEGMENT_AS_OF), k=4, seed=0)
        model.save(cat.spark, path)
        return model
    return cat.fitted("segments", build, lambda path: cust.SegmentModel.load(cat.spark, path))


def _segment_table(cat: Catalog) -> DataFrame:
    return cat.stored("segments", lambda: cust.segment_customers(_rfm(cat, SEGMENT_AS_OF),
                                                                 _segment_model(cat)))


def fit_segments(spark, tables_dir):
    """Size and mean raw profile of the four fitted segments."""
    return cust.fit_segments(_segment_table(_cat(spark, tables_dir)))


def segment_customers(spark, tables_dir):
    """Every person with segment and RFM values (the stored segment table)."""
    return _segment_table(_cat(spark, tables_dir))


def segment_label_map(spark, tables_dir):
    """Most frequent segment name per cluster of the segment table."""
    return cust.segment_label_map(_segment_table(_cat(spark, tables_dir)))


def assign_segments(spark, tables_dir):
    """Profiles as of 2018-10-01 scored with the fitted segmentation."""
    cat = _cat(spark, tables_dir)
    table = _segment_table(cat)
    return cust.assign_segments(_rfm(cat, PROFILE_AS_OF), _segment_model(cat),
                                cust.segment_label_map(table))


def segment_summary(spark, tables_dir):
    """Size, mean profile and share of each named segment."""
    return cust.segment_summary(_segment_table(_cat(spark, tables_dir)))


def lookup_segments(spark, tables_dir):
    """Segment and RFM look-up for every known person."""
    cat = _cat(spark, tables_dir)
    return cust.lookup_segments(cat.raw("shop_customers"), _segment_table(cat))


# Weekly series -------------------------------------------------------------

def weekly_revenue(spark, tables_dir):
    """Zero-filled weekly revenue and orders, partial edge weeks dropped."""
    return ts.weekly_revenue(_cat(spark, tables_dir).order_facts())


def weekly_supply(spark, tables_dir):
    """Distinct active sellers and products per week."""
    return ts.weekly_supply(_cat(spark, tables_dir).item_facts())


def weekly_features(spark, tables_dir):
    """The stored weekly forecasting feature table."""
    cat = _cat(spark, tables_dir)
    return cat.stored("weekly_features", lambda: ts.weekly_features(
        ts.weekly_revenue(cat.order_facts()), ts.weekly_supply(cat.item_facts())))


def next_week_revenue(spark, tables_dir):
    """Next week's revenue, and the same forecast for the twelve weeks before; the latest model is saved."""
    cat = _cat(spark, tables_dir)
    models = cat.stored("weekly_revenue_models", lambda: ts.weekly_revenue_models(ts.weekly_revenue(cat.order_facts())))
    latest = models.orderBy(F.col("week").desc()).limit(1).select("week", "intercept", "slope")
    replace_table(latest, cat.path("models/next_week_revenue"))
    return ts.next_week_revenue(models)


# Category forecast ---------------------------------------------------------

def _panel(cat: Catalog) -> DataFrame:
    return cat.stored("category_month_panel", lambda: fc.category_month_panel(cat.item_facts()))


def _last_known(cat: Catalog) -> DataFrame:
    return cat.stored("category_last_known", lambda: fc.last_known(_panel(cat)))


def _shares(cat: Catalog) -> DataFrame:
    return cat.stored("category_state_share", lambda: fc.category_state_share(cat.item_facts()))


def _growth_model(cat: Catalog, refit: bool = False):
    """The saved model and its holdout predictions, None if it was loaded."""
    def build(path):
        model, holdout = fc.fit_growth_model(_panel(cat), seed=0)
        model.save(path)
        return model, holdout
    return cat.fitted("growth", build, None if refit else lambda path: (PipelineModel.load(path), None))


def category_month_panel(spark, tables_dir):
    """The stored category x month revenue panel (and its last-known table)."""
    cat = _cat(spark, tables_dir)
    _last_known(cat)
    return _panel(cat)


def category_state_share(spark, tables_dir):
    """The stored state shares of each grouped category's revenue."""
    return _shares(_cat(spark, tables_dir))


def forecast_categories(spark, tables_dir):
    """Grouped categories known to the forecast, in code order."""
    return fc.forecast_categories(_cat(spark, tables_dir).item_facts())


def fit_growth_model(spark, tables_dir):
    """Holdout growth ratios (latest three months) of the fitted regressor."""
    cat = _cat(spark, tables_dir)
    _, holdout = _growth_model(cat, refit=True)
    if holdout is None:
        return spark.createDataFrame([], "category_grouped string, month date, growth_ratio double, predicted_growth_ratio double")
    return holdout


def category_revenue_backtest(spark, tables_dir):
    """Error of the growth model on months it has not seen, per category, beside that of last month's revenue."""
    return fc.category_revenue_backtest(_panel(_cat(spark, tables_dir)))


def resolve_categories(spark, tables_dir):
    """Requested category names resolved to a forecast group."""
    cat = _cat(spark, tables_dir)
    return fc.resolve_categories(cat.raw("search_requests"), fc.category_groups(cat.item_facts()))


def next_month_features(spark, tables_dir):
    """Each group's last known month rolled forward one month."""
    return fc.next_month_features(_last_known(_cat(spark, tables_dir)))


def _forecast(cat: Catalog, keep_unrounded=False):
    model, _ = _growth_model(cat)
    resolved = fc.resolve_categories(cat.raw("search_requests"), fc.category_groups(cat.item_facts()))
    return fc.forecast_category_revenue(resolved, fc.next_month_features(_last_known(cat)), model,
                                        keep_unrounded=keep_unrounded)


def forecast_category_revenue(spark, tables_dir):
    """Next-month revenue forecast per requested category."""
    return _forecast(_cat(spark, tables_dir))


def allocate_forecast(spark, tables_dir):
    """The stored state split of every category forecast."""
    cat = _cat(spark, tables_dir)
    states = [r["customer_state"] for r in cat.raw("shop_customers").select("customer_state")
              .filter(F.col("customer_state").isNotNull()).distinct().collect()]
    return cat.stored("state_forecast", lambda: fc.allocate_forecast(
        _forecast(cat, keep_unrounded=True), _shares(cat), states))


# Delivery risk -------------------------------------------------------------

def _delay_features(cat: Catalog) -> DataFrame:
    return cat.stored("delay_features", lambda: rk.delay_features(
        cat.order_facts(), cat.item_facts(), cat.raw("catalog_products"), cat.raw("order_payments")))


def _delay_model(cat: Catalog, refit: bool = False) -> rk.DelayModel:
    """The saved model; it is fitted if there is none or ``refit`` asks for it."""
    def load(path):
        return rk.DelayModel.load(cat.spark, path)

    def build(path):
        rk.fit_delay_model(_delay_features(cat), seed=0).save(path)
        return load(path)
    return cat.fitted("delay", build, None if refit else load)


def delay_features(spark, tables_dir):
    """The stored per-order features of the late-delivery model."""
    return _delay_features(_cat(spark, tables_dir))


def validate_delay_features(spark, tables_dir):
    """Validity of every feature row; invalid rows go to a quarantine table."""
    cat = _cat(spark, tables_dir)
    checked = cat.stored("delay_feature_checks", lambda: rk.validate_delay_features(_delay_features(cat)))
    cat.stored("delay_feature_quarantine", lambda: _delay_features(cat).join(
        checked.filter(~F.col("valid")), "order_id"))
    return checked


def encode_labels(spark, tables_dir):
    """Category and state codes of every feature row, learned from training rows."""
    cat = _cat(spark, tables_dir)
    feats = _delay_features(cat)
    train = rk.training_rows(feats)
    return rk.encode_labels(feats, rk.label_codes(train, "category"),
                            rk.label_codes(train, "customer_state"))


def fit_delay_model(spark, tables_dir):
    """Holdout probabilities of the fitted, calibrated late-delivery model."""
    cat = _cat(spark, tables_dir)
    return rk.holdout_predictions(_delay_features(cat), _delay_model(cat, refit=True))


def monitor_delay_model(spark, tables_dir):
    """Late share, predicted late share and ranking quality of the saved model per month."""
    cat = _cat(spark, tables_dir)
    return rk.monitor_delay_model(_delay_features(cat), _delay_model(cat))


def delay_top_factors(spark, tables_dir):
    """The model's three most important features."""
    factors = rk.delay_top_factors(_delay_model(_cat(spark, tables_dir)))
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(factors)], "rank int, feature string")


def score_delay_risk(spark, tables_dir):
    """Risk probability, band and top factors of every open order."""
    cat = _cat(spark, tables_dir)
    model = _delay_model(cat)
    return rk.score_delay_risk(_delay_features(cat), cat.current_orders(), model,
                               rk.delay_top_factors(model))


def what_if_delay_risk(spark, tables_dir):
    """Risk of a default order for every known category and state."""
    cat = _cat(spark, tables_dir)
    return rk.what_if_delay_risk(_delay_features(cat), _delay_model(cat))


def late_count_interval(spark, tables_dir):
    """Spread of the number of late open orders per customer state."""
    cat = _cat(spark, tables_dir)
    p = rk.stand_in_probabilities(cat.order_facts(), cat.current_orders())
    return rk.late_count_interval(p, ["customer_state"])


def late_count_interval_normal(spark, tables_dir):
    """Closed-form spread of late open orders per customer state."""
    cat = _cat(spark, tables_dir)
    p = rk.stand_in_probabilities(cat.order_facts(), cat.current_orders())
    return rk.late_count_interval_normal(p, ["customer_state"])


# Review retrieval ----------------------------------------------------------

def _index(cat: Catalog) -> DataFrame:
    return cat.stored("review_index", lambda: rt.build_review_index(
        rt.review_corpus(cat.reviews(), cat.order_facts()), cat.raw("review_vectors")))


def _cells(cat: Catalog):
    """The cells of the review index, and the index stored by cell."""
    def fit(path: str):
        model = rt.fit_cells(_index(cat))
        model.save(path)
        return model

    model = cat.fitted("review_cells", fit, KMeansModel.load)
    return model, cat.stored("review_index_by_cell", lambda: rt.assign_cells(_index(cat), model), partition_by="cell")


def build_review_index(spark, tables_dir):
    """Replace the stored review index (corpus rows with their vectors), check it, and store it by cell for approximate search."""
    cat = _cat(spark, tables_dir)
    built = rt.build_review_index(rt.review_corpus(cat.reviews(), cat.order_facts()),
                                  cat.raw("review_vectors"))
    path = cat.path("review_index_replaced")
    report = replace_table(built, path, "review_index").first()
    if not report["ok"]:
        raise RuntimeError(f"stored index rows differ: {report}")
    if report["stored"]:
        _cells(cat)
    return read_table(spark, path)


def search_reviews(spark, tables_dir):
    """Five nearest filtered reviews per search request."""
    cat = _cat(spark, tables_dir)
    return rt.search_reviews(_index(cat), cat.raw("search_requests"), k=5)


def _fallback_hits(cat: Catalog) -> DataFrame:
    return cat.stored("search_hits", lambda: rt.search_with_fallback(
        _index(cat), cat.raw("search_requests"), k=5))


def search_with_fallback(spark, tables_dir):
    """Search with the category relaxed when it finds nothing (stored hits)."""
    return _fallback_hits(_cat(spark, tables_dir))


def search_reviews_by_text(spark, tables_dir):
    """Five nearest comments per question, both encoded from their words; replaces the stored index of encoded comments."""
    cat = _cat(spark, tables_dir)
    vocabulary = cat.raw("encoder_vocabulary")
    corpus = rt.review_corpus(cat.reviews(), cat.order_facts())
    path = cat.path("text_index")
    replace_table(corpus.join(rt.text_vectors(corpus, "review_id", "text", vocabulary), "review_id"), path)
    return rt.search_by_text(read_table(spark, path), cat.raw("search_requests"), vocabulary, k=5)


def approx_search_reviews(spark, tables_dir):
    """Approximate five-nearest search that reads only the cells nearest to a request."""
    cat = _cat(spark, tables_dir)
    model, index = _cells(cat)
    return rt.approx_search_reviews(index, model, cat.raw("search_requests"), k=5)


def category_complaints(spark, tables_dir):
    """The eight comments nearest a complaint probe, per index category."""
    cat = _cat(spark, tables_dir)
    index = _index(cat)
    return rt.category_complaints(index, rt.complaint_probe(index), k=8, max_score=2)


def categorise_reviews(spark, tables_dir, **options):
    """Suggested categories of comments without one; replaces the stored table of suggestions."""
    cat = _cat(spark, tables_dir)
    path = cat.path("category_suggestions")
    replace_table(rt.categorise_reviews(_index(cat), **options), path)
    return read_table(spark, path)


def complaint_themes(spark, tables_dir):
    """Negative comments in eight themes, largest first; stores a summary with three typical comments per theme."""
    cat = _cat(spark, tables_dir)
    found = cat.stored("complaint_themes", lambda: themes.complaint_themes(_index(cat), k=8, max_score=2))
    replace_table(themes.theme_summary(found), cat.path("complaint_theme_summary"))
    return found


def review_digest(spark, tables_dir):
    """One quoted answer block per search request."""
    cat = _cat(spark, tables_dir)
    return rt.review_digest(cat.raw("search_requests"), _fallback_hits(cat))


# Approximate aggregates ----------------------------------------------------

def approx_distinct_buyers_by_month(spark, tables_dir):
    """Orders and approximate distinct buyers per month."""
    return approx.approx_distinct_buyers_by_month(_cat(spark, tables_dir).order_facts())


def approx_delivery_quantiles_by_state(spark, tables_dir):
    """Approximate median and 90th percentile delivery days per state."""
    cat = _cat(spark, tables_dir)
    return approx.approx_delivery_quantiles_by_state(cat.current_orders(), cat.raw("shop_customers"))


# Incremental tables --------------------------------------------------------

def upsert_orders(spark, tables_dir):
    """Merge the order export into the current-order table; rows that it holds already change nothing."""
    cat = _cat(spark, tables_dir)
    return upsert.CurrentOrders(spark, cat.path("upserted_orders")).apply(cat.raw("shop_orders"))


def _fact_store(cat: Catalog) -> upsert.OrderFactStore:
    """The store of incremental facts and daily metrics, with all rows of the current exports applied."""
    store = upsert.OrderFactStore(cat.spark, cat.path("fact_store"), *(cat.raw(x) for x in (
        "shop_customers", "catalog_products", "sellers", "category_names")))
    store.apply({name: cat.raw(name) for name in upsert.INPUTS})
    return store


def upsert_order_facts(spark, tables_dir):
    """Add the exports' new rows to the incremental fact table and bring the facts of their orders up to date."""
    return _fact_store(_cat(spark, tables_dir)).facts()


def daily_state_metrics(spark, tables_dir):
    """Dashboard sums per purchase date and customer state, kept current as exports arrive."""
    return _fact_store(_cat(spark, tables_dir)).daily_metrics().select(
        "purchase_date", "customer_state", F.col("n").alias("n_orders"), F.col("gmv").cast("double").alias("revenue"),
        F.col("on_time").alias("n_on_time"), F.col("score_n").alias("n_scored"), F.coalesce("score_sum", F.lit(0)).alias("score_sum"),
        F.col("ratio_n").alias("n_ratios"), F.coalesce("ratio_sum", F.lit(0.0)).alias("ratio_sum"))


# Audits and customer journeys ------------------------------------------------

def audit_exports(spark, tables_dir):
    """How many export records break which rule; the offending records go to a quarantine table."""
    cat = _cat(spark, tables_dir)
    report, failing = audit.audit_exports({name: cat.raw(name) for name in audit.AUDITED}, cat.order_facts())
    replace_table(failing, cat.path("export_quarantine"))
    return report


def late_delivery_causes(spark, tables_dir):
    """Where late orders lose their time, per route from seller state to customer state."""
    cat = _cat(spark, tables_dir)
    return audit.late_delivery_causes(cat.current_orders(), cat.raw("order_lines"), cat.raw("sellers"), cat.raw("shop_customers"))


def customer_cohorts(spark, tables_dir):
    """Repeat purchases and value to date of customers by the month of their first purchase."""
    return cust.customer_cohorts(_cat(spark, tables_dir).order_facts())


def segment_migration(spark, tables_dir, dates=("2017-10-01", "2018-01-01", "2018-04-01", "2018-07-01", "2018-10-01")):
    """People who moved between segments from one date to the next, under the saved segmentation."""
    cat = _cat(spark, tables_dir)
    return cust.segment_migration([(day, _rfm(cat, f"{day} 00:00:00")) for day in dates], _segment_model(cat))


def state_outlook(spark, tables_dir):
    """Next month's revenue, late orders to expect and customers per segment, for every state."""
    cat = _cat(spark, tables_dir)
    model, _ = _growth_model(cat)
    groups = _last_known(cat).select(F.col("category_grouped").alias("category"), "category_grouped")
    forecast = fc.forecast_category_revenue(groups, fc.next_month_features(_last_known(cat)), model, keep_unrounded=True)
    features = _delay_features(cat)
    waiting = rk.valid_features(features).join(rk.open_orders(cat.current_orders()).select("order_id"), "order_id", "left_semi")
    return outlook.state_outlook(
        cat.raw("shop_customers"), forecast.select("category_grouped", F.col("_total_unrounded").alias("revenue")), _shares(cat),
        _delay_model(cat).score(waiting), _segment_table(cat), cat.order_facts())


# Streams -------------------------------------------------------------------

def _stream_dirs(cat: Catalog, name: str) -> tuple[str, str]:
    return cat.path(f"streams/{name}/checkpoint"), cat.path(f"streams/{name}/table")


def stream_revenue_by_month(spark, tables_dir):
    """Monthly revenue kept current from the order export read as a stream."""
    cat = _cat(spark, tables_dir)
    ck, out = _stream_dirs(cat, "monthly_revenue")
    return streams.stream_revenue_by_month(spark, streams.export_glob(cat.source, "shop_orders"),
                                           cat.raw("order_payments"), ck, out)


def stream_late_delivery_alerts(spark, tables_dir):
    """Late-delivery alerts kept current from the order export stream."""
    cat = _cat(spark, tables_dir)
    ck, out = _stream_dirs(cat, "late_delivery_alerts")
    return streams.stream_late_delivery_alerts(spark, streams.export_glob(cat.source, "shop_orders"), ck, out)


def stream_review_import(spark, tables_dir):
    """The review table upserted from the review export stream."""
    cat = _cat(spark, tables_dir)
    ck, out = _stream_dirs(cat, "review_import")
    return streams.stream_review_import(spark, streams.export_glob(cat.source, "order_reviews"), ck, out)


def stream_search_answers(spark, tables_dir):
    """Search answers appended as requests stream in."""
    cat = _cat(spark, tables_dir)
    ck, out = _stream_dirs(cat, "search_answers")
    return streams.stream_search_answers(spark, streams.export_glob(cat.source, "search_requests"),
                                         _index(cat), ck, out)


def stream_weekly_supply(spark, tables_dir):
    """Weekly active sellers and products kept current from the line stream."""
    cat = _cat(spark, tables_dir)
    ck, out = _stream_dirs(cat, "weekly_supply")
    return streams.stream_weekly_supply(spark, streams.export_glob(cat.source, "order_lines"),
                                        cat.current_orders(), ck, out)


def embed_reviews(spark, tables_dir):
    """The review corpus with hashed-token vectors computed on the executors."""
    cat = _cat(spark, tables_dir)
    return rt.embed_reviews(rt.review_corpus(cat.reviews(), cat.order_facts()))
