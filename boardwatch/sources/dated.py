"""Tables kept as one folder per date: `<root>/snapshot_date=<date>`.

A date is complete once its folder holds `_SUCCESS`, which is written after the rows. Writing a
date replaces that date and no other, so any run can be repeated. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.days import Calendar
from boardwatch.sources.files import Folder
from boardwatch.sources.formats import read_options, write_options

DATE_COLUMN = "snapshot_date"


def write_days(
    df: DataFrame,
    root: str,
    even_if_empty: Iterable[date] = (),
    unfinished: Iterable[date] = (),
    column: str = DATE_COLUMN,
    fmt: str = "parquet",
    regroup: bool = True,
) -> Calendar:
    """Overwrite the date partitions present in `df` in a single job and return their dates.

    Dates in `even_if_empty` that have no rows are committed as empty partitions. Dates in
    `unfinished` are written but not marked complete, so readers skip them.

    `regroup` rebalances by date, splitting large partitions, so that each task does not write a
    small file for every date. Disable it if the input is already clustered by date.
    """
    if regroup:
        df = df.hint("rebalance", column)
    observation = Observation()
    (
        df.observe(observation, F.collect_set(column).alias("days"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .save(str(root), fmt, **write_options(fmt))
    )
    written_days = Calendar(observation.get["days"])
    commit_date_partitions(
        df,
        root,
        written_days,
        Calendar(even_if_empty) - written_days,
        unfinished,
        column,
        fmt,
    )
    return written_days


def commit_date_partitions(
    df: DataFrame,
    root: str,
    written_days: Calendar,
    empty: Calendar,
    unfinished: Iterable[date] = (),
    column: str = DATE_COLUMN,
    fmt: str = "parquet",
) -> None:
    """Truncate the `empty` partitions and add success markers after `df` has been written.

    Dates in `unfinished` are not marked complete.
    """
    folder = Folder(df.sparkSession, root)
    for partition in (f"{column}={day}" for day in empty):
        if folder.has(partition):
            df.drop(column).limit(0).write.save(
                folder.child(partition), fmt, "overwrite"
            )
    folder.mark_complete(
        f"{column}={day}" for day in (written_days | empty) - unfinished
    )


def completed_days(
    spark: SparkSession, root: str, column: str = DATE_COLUMN
) -> Calendar:
    """Return the dates of the complete partitions under `root`."""
    return Calendar(map(date.fromisoformat, Folder(spark, root).completed(column)))


def read_date_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    days: Iterable[date | None] | None = None,
    column: str = DATE_COLUMN,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the partitions for `days` (default: all complete). `schema` includes the date column."""
    days = completed_days(spark, root, column) if days is None else Calendar(days)
    reader = spark.read.format(fmt).schema(schema).options(**read_options(fmt))
    if days:
        reader = reader.option("basePath", str(root))
    df = reader.load([f"{root}/{column}={day}" for day in days])
    return df.select(column, *(name for name in df.columns if name != column))


def write_date_partitions(
    df: DataFrame,
    root: str,
    even_if_empty: Iterable[date] = (),
    column: str = DATE_COLUMN,
) -> DataFrame:
    """Write `df` partitioned by date and read back the written partitions."""
    written_days = write_days(df, root, even_if_empty, column=column)
    return read_date_partitions(df.sparkSession, root, df.schema, written_days, column)
