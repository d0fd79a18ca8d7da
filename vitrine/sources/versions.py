"""Tables that are replaced as a whole, without ever removing what a reader may still be reading."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _matching(spark: SparkSession, pattern: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on any file system that Spark can read."""
    return sorted(x.getPath().toString() for x in _matching(spark, pattern))


def file_states(spark: SparkSession, patterns: list[str]) -> list[tuple[str, int, int]]:
    """Path, length and modification time of all files that match."""
    return sorted((x.getPath().toString(), x.getLen(), x.getModificationTime())
                  for pattern in patterns for x in _matching(spark, pattern))


def plain(path: str) -> str:
    """A path as a pattern that matches only itself."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


class VersionedTable:
    """A table whose every version is a numbered folder, complete once Spark has left its ``_SUCCESS`` file there.

    A writer that stops half-way leaves a folder that no one reads, and writing the same version again uses a new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folders(self) -> dict[int, str]:
        done = [x.rsplit("/", 1)[0] for x in matching_files(self.spark, f"{plain(self.path)}/v=*/_SUCCESS")]
        return {int(re.search(r"/v=(\d+)-\w+$", x)[1]): x for x in done}

    def latest_version(self) -> int | None:
        return max(self._folders(), default=None)

    def has_version(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and latest >= version

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read(self, version: int | None = None) -> DataFrame | None:
        folders = self._folders()
        folder = folders.get(max(folders, default=None) if version is None else version)
        return None if folder is None else self.spark.read.parquet(folder)

    def read_all(self) -> DataFrame | None:
        """All versions together, for outputs that only grow."""
        folders = self._folders()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version}-{uuid.uuid4().hex[:12]}")
