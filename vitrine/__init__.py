"""vitrine: marketplace analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by subject
(facts, KPIs, sales, products, customers, time series, forecasting, delivery
risk, review retrieval, streaming).  ``vitrine.plans.jobs`` binds them to a
folder of exported Parquet tables so each job can be run by name.
"""

__version__ = "0.1.0"
