"""Ingest daily CSV exports into date-partitioned snapshots, tracking the status of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.csv_records import csv_fields
from boardwatch.functions.values import iso_date, plain_amount
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.plans.board import KEY
from boardwatch.sources.dated import write_date_partitions
from boardwatch.sources.formats import write_files
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import new_folder, save

# Export columns in file order, mapped to their parsers (None for string columns).
# Older exports omit the trailing `salary` column.
EXPORT_LAYOUT = {
    "snapshot_date": iso_date,
    "job_key": None,
    "title": None,
    "company": None,
    "location": None,
    "posted_date": iso_date,
    "salary": plain_amount,
}


def ingest_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports into `<output>/snapshots` and return the status of each line.

    A line is "loaded", "superseded" by a later one for the same date and job, or quarantined in
    `<output>/quarantine` as "malformed" or "invalid".
    """
    output = output or new_folder(spark, "exports")
    lines = save(parse_export_lines(read_table(spark, data_dir, "export_lines")))
    rejected = lines.where("problem IS NOT NULL").drop(*EXPORT_LAYOUT)
    quarantined = write_files(rejected, output, "quarantine")
    valid = lines.where("problem IS NULL").select("line_id", *EXPORT_LAYOUT)
    loaded = write_date_partitions(
        dedupe_snapshot(valid, KEY, ["line_id"]), f"{output}/snapshots"
    )
    return (
        valid.join(
            loaded.selectExpr("line_id", "'loaded' AS status"), "line_id", "left"
        )
        .selectExpr(
            "line_id", "coalesce(status, 'superseded') AS status", *EXPORT_LAYOUT
        )
        .unionByName(quarantined.selectExpr("line_id", "problem AS status"), True)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` into typed columns, skipping headers.

    `problem` is "malformed" for bad quoting or a wrong field count, "invalid" for a missing date or
    key or an unparseable value, and otherwise null. Only rejected lines retain their raw text.
    """
    raw_cols = {
        name: F.get("fields", index) for index, name in enumerate(EXPORT_LAYOUT)
    }
    typed_cols = {
        name: parser(raw_cols[name]) for name, parser in EXPORT_LAYOUT.items() if parser
    }
    is_invalid = F.expr("snapshot_date IS NULL OR job_key IS NULL")
    for name in typed_cols:
        is_invalid |= F.isnull(name) & F.isnotnull(raw_cols[name])
    is_well_formed = F.array_size("fields").between(len(raw_cols) - 1, len(raw_cols))
    reject_reason = F.when(is_well_formed, F.when(is_invalid, "invalid")).otherwise(
        "malformed"
    )
    return (
        lines.where("NOT startswith(coalesce(line_text, ''), 'snapshot_date,')")
        .withColumn("fields", csv_fields(F.col("line_text")))
        .withColumns({**raw_cols, **typed_cols})
        .withColumn("problem", reject_reason)
        .withColumn("line_text", F.expr("IF(problem IS NULL, NULL, line_text)"))
        .drop("fields")
    )
