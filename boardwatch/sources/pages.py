"""A date-partitioned archive of captured pages, stored as JSON Lines or Parquet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardwatch.days import Calendar
from boardwatch.sources.dated import DATE_COLUMN, read_date_partitions, write_days
from boardwatch.sources.files import Folder
from boardwatch.sources.tables import SCHEMAS


def archive_pages(pages: DataFrame, root: str, fmt: str = "parquet") -> Calendar:
    """Write pages partitioned by date. The date is stored in the path, not in the files.

    The input is already clustered by date, so each task writes its rows without shuffling HTML.
    """
    return write_days(pages, root, fmt=fmt, regroup=False)


def read_pages(
    spark: SparkSession, root: str, day: date, fmt: str = "parquet"
) -> DataFrame:
    """Read one day's raw pages with their date column. A missing partition yields no rows."""
    days = [day] if Folder(spark, root).has(f"{DATE_COLUMN}={day}") else []
    return read_date_partitions(spark, root, SCHEMAS["job_pages"], days, fmt=fmt)
