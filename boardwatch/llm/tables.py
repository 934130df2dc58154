"""Read corpus tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Required columns per table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, failing fast if a required column is missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in table.columns
    ]:
        raise ValueError(f"the table {name} lacks the columns {missing}")
    return table
