"""Deduplicate and validate captured records before they are diffed or served."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_HOT_KEYS,
    ROWS_PER_SALT,
    salted_join,
)
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.dated import commit_date_partitions, read_date_partitions
from boardwatch.sources.tables import JOB_FIELDS
from boardwatch.sources.workspace import new_folder, save

# Maps each rule to its failure condition. A condition that evaluates to null is not a violation.
VALIDATION_RULES = {
    "missing_key": "job_key IS NULL",
    "blank_title": "coalesce(trim(title), '') = ''",
    "bad_salary": "salary <= 0",
    "posted_in_future": "posted_date > snapshot_date",
    "unknown_company": "unknown_company",
    "unknown_location": "unknown_location",
}
# Page IDs increase in arrival order, so an ID range of this width gives a reasonably sized file.
_PAGES_PER_FILE = 250_000


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per date and job, adding a capture count and a conflict flag."""
    captures = Board(spark, data_dir).captures()
    fields_struct = F.struct(*JOB_FIELDS)
    return dedupe_snapshot(
        captures.select("snapshot_date", *KEY, "page_id", *JOB_FIELDS).distinct(),
        KEY,
        captures=F.count("*"),
        conflicting=F.min(fields_struct) != F.max(fields_struct),
    ).drop("company", "posted_date")


def validate_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Split the captures from `start` to `end` into clean and quarantined records.

    Output is partitioned by date within `verdict=clean` and `verdict=quarantine` under
    `<output>/captures`; other dates are unchanged. Returns the quarantined captures with every
    rule they violate. Full rows are shuffled once, both to deduplicate and to size output files.
    """
    path = f"{output or new_folder(spark, 'validation')}/captures"
    board = Board(spark, data_dir)
    days = board.snapshot_days.between(start, end)
    captures = board.table("job_snapshots").where(days.holds())
    dimensions = {
        "company": board.table("companies"),
        "location": board.table("places"),
    }
    flagged = _dedupe_skewed_pages(captures)
    for column, dimension in dimensions.items():
        flagged = _flag_unknown(flagged, captures.select(column), dimension, column)
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', '')" for rule, condition in VALIDATION_RULES.items()
    )
    observation = Observation()
    validated = (
        flagged.selectExpr(
            *captures.columns,
            f"nullif(array_remove(array({rule_exprs}), ''), array()) AS reasons",
            f"page_id DIV {_PAGES_PER_FILE} AS file",
        )
        .repartition("snapshot_date", "file")
        .dropDuplicates(["snapshot_date", "file", "page_id"])
        .withColumn("verdict", F.expr("IF(reasons IS NULL, 'clean', 'quarantine')"))
        .drop("file")
    )
    (
        validated.observe(
            observation,
            F.expr("collect_set(struct(verdict, snapshot_date)) AS folders"),
        )
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, "overwrite", partitionBy=["verdict", "snapshot_date"])
    )
    output_df = validated.drop("verdict")
    for verdict in "clean", "quarantine":
        written_days = Calendar(
            day for partition, day in observation.get["folders"] if partition == verdict
        )
        commit_date_partitions(
            output_df,
            f"{path}/verdict={verdict}",
            written_days,
            empty=days - written_days,
        )
    quarantine = read_date_partitions(
        spark, f"{path}/verdict=quarantine", output_df.schema, days
    )
    return quarantine.select("page_id", "snapshot_date", "job_key", "reasons")


def _dedupe_skewed_pages(captures: DataFrame) -> DataFrame:
    """Deduplicate hot page IDs whose duplicates would otherwise overload a single task."""
    row_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    with_row_id = captures.withColumn("place", row_id)
    hot_keys = (
        with_row_id.groupBy("page_id")
        .agg(F.count("*").alias("copies"), F.min("place").alias("kept"))
        .where(F.col("copies") > ROWS_PER_SALT)
        .orderBy(F.desc("copies"), "page_id")
        .limit(MAX_HOT_KEYS)
    )
    joined = with_row_id.join(F.broadcast(hot_keys), "page_id", "left")
    return joined.where("kept IS NULL OR kept = place").select(captures.columns)


def _flag_unknown(
    df: DataFrame, values: DataFrame, dimension: DataFrame, column: str
) -> DataFrame:
    """Add an `unknown_<column>` flag for values missing from the dimension table.

    Only distinct values are joined to the dimension, since it grows with the job board.
    """
    unmatched = values.dropna().distinct().join(dimension, column, "left_anti")
    unmatched = save(unmatched.withColumn(f"unknown_{column}", F.lit(True)))
    estimated_bytes = unmatched.agg(F.sum(F.octet_length(column) + 64)).first()[0] or 0
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(unmatched), column, "left")
    return salted_join(df, unmatched, [column], spread_by="page_id", how="left")
