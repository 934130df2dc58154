"""Publish results for a dashboard as files and as SQL views or tables.

Files are written as a new version, and the view or table is repointed only after the write
completes. A failed refresh therefore leaves the previously published version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardwatch.sources.versioned import latest_path, write_version


def publish(
    rows: DataFrame, name: str, folder: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Create or replace the temporary view `name` from `rows` and return it.

    If `folder` is set, the rows are first materialized there as the next version of
    `<name>.<fmt>`. The view then reads those files, so queries do not recompute the result.
    """
    published = (
        rows if folder is None else write_version(rows, f"{folder}/{name}.{fmt}", fmt)
    )
    published.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def publish_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Like `publish`, but register a Parquet table that persists for the catalog's lifetime."""
    spark = rows.sparkSession
    root = f"{folder}/{name}.parquet"
    write_version(rows, root)
    return register_external_table(spark, name, latest_path(spark, root), rows.schema)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Point the catalog table `name` at the Parquet files in `path` in a single operation.

    The table is external, so dropping it never deletes files. `name` must be unused or refer to
    an external table with the same schema.
    """
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(name, path, "parquet", schema.toNullable())
    schema_matches = spark.table(name).schema.simpleString() == schema.simpleString()
    if spark.catalog.getTable(name).tableType != "EXTERNAL" or not schema_matches:
        raise ValueError(f"{name} is taken by a view, a managed table or other columns")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
