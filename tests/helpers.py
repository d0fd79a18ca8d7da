"""Builders of small export tables for tests."""

from __future__ import annotations

import datetime as dt

from vitrine.sources.schemas import EXPORT_SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def export(spark, name: str, rows: list[dict]):
    """An export DataFrame with its declared schema; missing fields are null."""
    schema = EXPORT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
