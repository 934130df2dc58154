"""Versioned tables that stay readable while they are replaced, such as the target of a merge.

Each write goes to a new directory, `<root>/version=<n>`, and readers use the latest complete one.
An interrupted write therefore loses no data. Assumes a single writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardwatch.sources.files import Folder
from boardwatch.sources.formats import write_files


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Write a DataFrame as the next version of a table and read it back."""
    return write_files(
        df,
        root,
        f"version={_get_latest_version(Folder(df.sparkSession, root)) + 1}",
        fmt,
    )


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the latest complete version of a Parquet table, or return None if there is none."""
    path = latest_path(spark, root)
    return spark.read.parquet(path) if path else None


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Return the path of a table's latest complete version, or None if there is none."""
    folder = Folder(spark, root)
    version = _get_latest_version(folder)
    return folder.child(f"version={version}") if version else None


def _get_latest_version(folder: Folder) -> int:
    return max(map(int, folder.completed("version")), default=0)
