"""A source folder of exports plus the derived tables built from it.

``Catalog`` reads the raw exports with their declared schemas and builds the
shared derived tables (current orders, line facts, order facts, imported
reviews) once per state of the source folder and Spark application: when export
files arrive or change, the next job builds them anew.  Each derived table is
written below the cluster's shared folder and read back, which also cuts the
lineage of later jobs at a durable point: a lost executor re-reads stored
files instead of recomputing the joins.

Tables that jobs replace or update, and stream checkpoints, lie in the folder
that ``store`` or the setting ``spark.vitrine.store`` names, in a place that
depends on the source alone: a later application replaces, updates and resumes
what an earlier one left there.  Without a store they last for one application.
"""

from __future__ import annotations

import threading
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import facts
from vitrine.sources.versions import VersionedTable, file_states, plain
from vitrine.session import new_run_dir
from vitrine.sources import reviews as review_source
from vitrine.sources.exports import read_export

_LOCK = threading.Lock()
_CATALOGS: dict[tuple[str, str], "Catalog"] = {}


class Catalog:
    def __init__(self, spark: SparkSession, source: str, store: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.run = new_run_dir(spark, "catalog")
        store = store or spark.conf.get("spark.vitrine.store", None)
        self.root = f"{store.rstrip('/')}/{sha256(self.source.encode()).hexdigest()[:16]}" if store else self.run
        self._stored: dict[str, str] = {}
        self._files: list[tuple[str, int, int]] = []
        self._objects: dict[str, object] = {}
        self._loaded: dict[str, object] = {}
        self._lock = threading.RLock()

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "Catalog":
        """The catalog of ``source`` shared by all jobs of this application."""
        key = (spark.sparkContext.applicationId, source.rstrip("/"))
        with _LOCK:
            cat = _CATALOGS.get(key)
            if cat is None or cat.spark is not spark:
                cat = cls(spark, source)
                _CATALOGS[key] = cat
            return cat

    def _refresh(self) -> None:
        """Forget derived tables that were built from other export files than those that lie in the source now."""
        files = file_states(self.spark, [f"{plain(self.source)}/*.parquet", f"{plain(self.source)}/*.parquet/*.parquet"])
        if files != self._files:
            self._stored, self._files = {}, files

    def raw(self, name: str) -> DataFrame:
        return read_export(self.spark, self.source, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str, build, sort_by: str | None = None, partition_by: str | None = None) -> DataFrame:
        """Build table ``name`` once, store it and return the stored copy.

        ``sort_by`` orders rows within each file, so Parquet row-group
        statistics let range filters on that column skip data.
        ``partition_by`` gives each value of a column its own folder; large
        values are spread over several files.
        """
        with self._lock:
            self._refresh()
            if name not in self._stored:
                df = build()
                if sort_by:
                    df = df.sortWithinPartitions(sort_by)
                if partition_by:
                    df = df.hint("rebalance", F.col(partition_by))
                path = f"{self.run}/{name}-{uuid.uuid4().hex[:12]}"
                df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
                self._stored[name] = path
            return self.spark.read.parquet(self._stored[name])

    def fitted(self, name: str, build, load=None):
        """Model ``name``, fitted once per application; ``build(path)`` fits it and saves it in that new folder.

        With ``load``, a model that an earlier application left in the store is read by ``load(path)`` instead of
        being fitted again.
        """
        with self._lock:
            if name in self._objects:
                return self._objects[name]
            saved = VersionedTable(self.spark, self.path(f"models/{name}/saved"))
            if load:
                if name not in self._loaded and (last := saved.read()) is not None:
                    self._loaded[name] = load(last.first()["path"])
                if name in self._loaded:
                    return self._loaded[name]
            path = self.path(f"models/{name}/{uuid.uuid4().hex[:12]}")
            self._objects[name] = build(path)
            saved.commit(self.spark.createDataFrame([(path,)], "path string"), saved.next_version())
            return self._objects[name]

    # Derived tables shared by many jobs.
    def current_orders(self) -> DataFrame:
        return self.stored("current_orders", lambda: facts.current_orders(self.raw("shop_orders")))

    def customer_orders(self) -> DataFrame:
        """Current orders with their customer's attributes, joined once for both fact tables."""
        return self.stored("customer_orders", lambda: facts.with_customers(self.current_orders(), self.raw("shop_customers")))

    def item_facts(self) -> DataFrame:
        return self.stored("item_facts", lambda: facts.build_item_facts(
            self.raw("order_lines"), self.customer_orders(), self.raw("catalog_products"),
            self.raw("sellers"), None, self.raw("category_names"),
            orders_are_current=True),
            sort_by="order_purchase_timestamp")

    def order_facts(self) -> DataFrame:
        return self.stored("order_facts", lambda: facts.build_order_facts(
            self.customer_orders(), None, self.item_facts(),
            self.raw("order_payments"), self.raw("order_reviews"), orders_are_current=True),
            sort_by="order_purchase_timestamp")

    def reviews(self) -> DataFrame:
        return self.stored("reviews", lambda: review_source.clean_reviews(self.raw("order_reviews")))
