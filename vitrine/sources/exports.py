"""Sources and sinks for the marketplace exports.

* ``read_export``: one export table from a folder of Parquet files.
* ``load_csv`` / ``load_zipped_csv``: the same exports shipped as CSV, plain or
  inside ZIP archives.
* ``coerce_dates`` / ``normalize_missing``: the cleaning applied on load.
* ``replace_table``: store a new version of a table and check the stored row count.
* ``load_exports`` / ``load_csv_exports``: all of the above for a folder of exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType, TimestampNTZType, TimestampType

from vitrine.sources.archives import read_zipped_text
from vitrine.sources.schemas import EXPORT_SCHEMAS, LOADED_EXPORTS
from vitrine.sources.versions import VersionedTable, matching_files, plain


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def _iso_timestamp(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), text.try_cast("timestamp_ntz"))


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read export ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in EXPORT_SCHEMAS:
        reader = reader.schema(EXPORT_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a header CSV export.  Quoted fields may hold commas and line breaks.

    Columns are found by their name in the header; those of ``schema`` that it lacks are null.  A file is read by one task;
    without ``multiline``, for files whose fields hold no line breaks, large ones are split.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE")
    if schema is None:
        return coerce_dates(reader.option("inferSchema", True).csv(path))
    rows = reader.csv(path)
    missing = {name: F.lit(None).cast("string") for name in schema.names if name not in rows.columns}
    return coerce_dates(cast_to_schema(rows.withColumns(missing), schema))


def load_zipped_csv(spark: SparkSession, paths: str, member: str, schema: StructType) -> DataFrame:
    """Read CSV member ``member`` from every ZIP archive matching ``paths``; text columns named like dates become timestamps."""
    return coerce_dates(cast_to_schema(read_zipped_text(spark, paths, member, schema.names), schema))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to a declared schema; bad values become null."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            cols.append(_iso_timestamp(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def date_like_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'date' or 'timestamp' (any case), or that
    already hold timestamps."""
    return [f.name for f in df.schema.fields
            if "date" in f.name.lower() or "timestamp" in f.name.lower()
            or isinstance(f.dataType, (TimestampNTZType, TimestampType))]


def coerce_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Store date-like columns as naive timestamps.

    Text must be an ISO date, with or without a time and its fraction; anything else becomes null.
    """
    columns = date_like_columns(df) if columns is None else columns
    types = dict(df.dtypes)
    out = df
    for c in columns:
        if types[c] in ("timestamp_ntz",):
            continue
        if types[c] == "timestamp":
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
        elif types[c] == "date":
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
        else:
            out = out.withColumn(c, _iso_timestamp(F.col(c).cast("string")))
    return out


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns and empty text into null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.nullif(F.col(f.name), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def replace_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Replace the stored table at ``path`` with ``df`` and check it.

    The table is versioned (see ``VersionedTable``): the new rows become the
    next version and earlier versions stay on storage untouched.  The rows
    sent are counted from ``df``, the stored rows by reading the committed
    version back.  Returns one row: table_name, expected, stored, ok.
    """
    spark = df.sparkSession
    table = VersionedTable(spark, path)
    expected = df.count()
    version = table.next_version()
    table.commit(df, version)
    stored = table.read(version).count()
    return spark.createDataFrame(
        [(name or path.rstrip("/").split("/")[-1], expected, stored, expected == stored)],
        "table_name string, expected bigint, stored bigint, ok boolean")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table stored by ``replace_table``."""
    df = VersionedTable(spark, path).read()
    if df is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return df


def load_exports(spark: SparkSession, source_folder: str, target_folder: str,
                 tables: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Store every raw export whole below ``target_folder`` and report row counts.

    Date-like columns become timestamps (bad values null), NaN becomes null;
    rows are neither deduplicated nor filtered.  The tables are independent,
    so up to ``parallel`` of them are stored as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def store(name: str) -> DataFrame:
        df = normalize_missing(coerce_dates(read_export(spark, source_folder, name)))
        return replace_table(df, f"{target_folder.rstrip('/')}/{name}", name)

    names = tables or LOADED_EXPORTS
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        reports = list(pool.map(store, names))
    # Each report is one small local row; combine them in table order.
    rows = [tuple(r.first()) for r in reports]
    return spark.createDataFrame(rows, "table_name string, expected bigint, stored bigint, ok boolean")


CSV_REPORT = "table_name string, found boolean, expected bigint, stored bigint, n_values bigint, ok boolean"


def load_csv_exports(spark: SparkSession, folder: str, target: str, tables: list[str]) -> DataFrame:
    """Store exports that were shipped as ``<name>.csv`` or as ``<name>.zip``, and report what was stored.

    Either is a file or a folder of files; an archive holds the member ``<name>.csv``.  Each export found replaces its
    stored table below ``target``, repeated rows included.  An absent one is reported with ``found`` false, and its
    earlier stored table stays.  Columns named like dates become timestamps, see ``coerce_dates``; empty text and NaN
    become null.  ``expected`` counts the records of the files, ``stored`` and ``n_values`` the rows and the non-null
    values of the stored table.
    """
    rows = []
    for name in tables:
        source = f"{folder.rstrip('/')}/{name}"
        if matching_files(spark, f"{plain(source)}.csv"):
            df = load_csv(spark, f"{source}.csv", EXPORT_SCHEMAS[name])
        elif matching_files(spark, f"{plain(source)}.zip"):
            df = load_zipped_csv(spark, f"{source}.zip", f"{name}.csv", EXPORT_SCHEMAS[name])
        else:
            rows.append((name, False, None, None, None, None))
            continue
        path = f"{target.rstrip('/')}/{name}"
        report = replace_table(normalize_missing(df), path, name).first()
        stored = read_table(spark, path)
        values = stored.select(sum((F.count(x) for x in stored.columns), F.lit(0))).first()[0]
        rows.append((name, True, report["expected"], report["stored"], values, report["ok"]))
    return spark.createDataFrame(rows, CSV_REPORT)
