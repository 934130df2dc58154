"""The input tables and their declared schemas.

A table is a Parquet file, or a directory of them, named `<data_dir>/<table>.parquet`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardwatch.days import Calendar
from boardwatch.sources.files import Folder, escape_glob

# The job attributes that are compared between daily snapshots.
JOB_FIELDS = ("title", "company", "location", "salary", "posted_date")
JOB_SCHEMA = "title STRING, company STRING, location STRING, salary DECIMAL(12,2), posted_date DATE"

_FETCHES = """page_id BIGINT, snapshot_date DATE, fetched_at TIMESTAMP_NTZ, url STRING,
    http_status INT, html STRING"""

SCHEMAS = {
    "capture_markers": "marker_id BIGINT, snapshot_date DATE, path STRING, landed_at TIMESTAMP_NTZ",
    "job_pages": _FETCHES,
    "listing_pages": _FETCHES,
    "job_snapshots": f"""page_id BIGINT, snapshot_date DATE, fetched_at TIMESTAMP_NTZ,
        job_key STRING, {JOB_SCHEMA}, seniority STRING, job_type STRING, tags ARRAY<STRING>,
        description STRING""",
    "scraped_jobs": """page_id BIGINT, snapshot_date DATE, url STRING, title STRING, company STRING,
        location STRING, salary STRING, posted_date STRING, openings STRING, tags STRING""",
    "export_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "logged_changes": f"""change_id BIGINT, snapshot_date DATE, prev_date DATE, job_key STRING,
        change_type STRING, before_row STRUCT<{JOB_SCHEMA}>, after_row STRUCT<{JOB_SCHEMA}>,
        recorded_at TIMESTAMP_NTZ""",
    "warehouse_jobs": f"""job_key STRING, {JOB_SCHEMA}, is_open BOOLEAN, updated_on DATE,
        note STRING""",
    "url_redirects": "redirect_id BIGINT, seen_at TIMESTAMP_NTZ, from_url STRING, to_url STRING",
    "companies": "company STRING, sector STRING, parent_company STRING",
    "places": "location STRING, country STRING, world_region STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
}

# About a terabyte per micro-batch, so that a large backlog is committed incrementally.
_FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_on(
    spark: SparkSession, data_dir: str, name: str, days: Iterable[date]
) -> DataFrame:
    """Read the given dates of an input table, listing only their partitions if date-partitioned."""
    days, table_dir = Calendar(days), Folder(spark, f"{data_dir}/{name}.parquet")
    partitions = list(filter(table_dir.has, (f"snapshot_date={day}" for day in days)))
    if not partitions:
        return read_table(spark, data_dir, name).where(days.holds())
    reader = spark.read.schema(SCHEMAS[name]).option("basePath", table_dir.path)
    return reader.parquet(*map(table_dir.child, partitions))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, at most `files_per_batch` files per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{escape_glob(str(data_dir))}/{{{name}}}.parquet"
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH
    )
    return reader.schema(SCHEMAS[name]).parquet(path)
