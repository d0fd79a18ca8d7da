"""Compare a Spark result with a DuckDB reference result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

EXPORT_TABLES = ["category_names", "sellers", "catalog_products", "shop_customers",
                 "shop_orders", "order_lines", "order_payments", "order_reviews",
                 "review_vectors", "search_requests"]


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    try:
        for t in EXPORT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def same_rows(spark_rows, ref_rows, rel_tol=1e-9, abs_tol=1e-9):
    """Order-independent comparison with a float tolerance; returns (ok, message)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(r))
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=lambda r: repr(r))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel_tol, abs_tol=abs_tol):
                    return False, f"value {x} != {y}"
            elif u != v:
                return False, f"value {x} != {y}"
    return True, "ok"
