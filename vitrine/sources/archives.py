"""CSV files inside ZIP archives, read as streams on the executors."""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 16 << 20


def read_member(path: str, member: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one CSV member, all columns as text; nothing if the archive lacks it.

    The archive is read where it lies and decompressed as rows are needed, so memory holds a block of text at a time.  A
    record may be as long as one block.  Empty fields are null, also quoted ones; missing columns are null.
    """
    storage, name = fs.FileSystem.from_uri(path)
    with storage.open_input_file(name) as file, zipfile.ZipFile(file) as archive:
        if member not in archive.namelist():
            return
        with archive.open(member) as text:
            yield from csv.open_csv(
                text, read_options=csv.ReadOptions(block_size=BLOCK_BYTES),
                parse_options=csv.ParseOptions(newlines_in_values=True),
                convert_options=csv.ConvertOptions(
                    include_columns=columns, include_missing_columns=True, column_types=dict.fromkeys(columns, pa.string()),
                    null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=True))


def read_zipped_text(spark: SparkSession, paths: str, member: str, columns: list[str]) -> DataFrame:
    """CSV member ``member`` of every archive below ``paths``, one archive per task, all columns as text.

    Spark lists the archives; their content is opened by pyarrow, which knows local, HDFS, S3 and GCS paths.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from read_member(path, member, columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths).select("path")
    return files.mapInArrow(extract, ", ".join(f"`{x}` string" for x in columns))
