"""Streaming utilities whose cost per micro-batch scales with the batch, not the full history."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.days import Calendar
from boardwatch.operators.diff import find_new_items
from boardwatch.sources.files import Folder
from boardwatch.sources.formats import write_files

# There is no watermark, so state is never evicted and would outgrow the executors' heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drain(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object], checkpoint: str
) -> None:
    """Call `batch_fn` with each available micro-batch and its ID, then stop.

    After a failure, the last batch is replayed with the same ID and rows.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    with _temporary_conf_defaults(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class BatchTable:
    """A streaming sink that writes one directory per batch, so that replays are idempotent.

    `merge_fn` combines rows across batches, for example by keeping the latest per key. It must
    give the same result when applied incrementally. Batches are merged on read, and the writer
    compacts the table every `compact_every` batches to limit the number of directories to scan.
    Without `merge_fn`, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = schema
        self._fold = merge_fn
        self._compact_every = compact_every

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back. Rows must already be merged within the batch."""
        write_files(df, self._folder.path, f"batch={batch_id}")
        if self._fold and (batch_id + 1) % self._compact_every == 0:
            if str(batch_id) not in self._folder.completed("through"):
                write_files(self.read(), self._folder.path, f"through={batch_id}")
        return self._scan([f"batch={batch_id}"])

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read all batches, or only those with an ID below `before`."""
        batch_dirs = _get_active_batch_dirs(
            (name for (name,) in self._folder.complete_paths("*")), before
        )
        df = self._scan(batch_dirs)
        return self._fold(df) if self._fold and len(batch_dirs) > 1 else df

    def _scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder.child, batch_dirs)
        )


class DatedBatchTable:
    """A `BatchTable` partitioned by the date `column`, stored as `<root>/on=<date>/batch=<n>`.

    A batch writes, reads and compacts only the partitions it affects. A partition is compacted once
    it has `compact_every` directories. `merge_fn` must not combine rows from different dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        column: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = schema
        self._column = column
        self._fold = merge_fn
        self._compact_every = compact_every

    def add(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, Calendar]:
        """Merge and write a batch, then return the stored rows and their dates."""
        days = self._write(self._fold(df), "batch", batch_id)
        # Compact only earlier batches, since this one may still be replayed.
        prior_dirs = self._parts(days if batch_id else Calendar(), before=batch_id)
        if days_to_compact := Calendar(
            day for day in prior_dirs if len(prior_dirs[day]) >= self._compact_every
        ):
            self._write(
                self.read(days_to_compact, before=batch_id), "through", batch_id - 1
            )
        return self._scan([f"on={day}/batch={batch_id}" for day in days]), days

    def read(
        self, days: Calendar | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the rows for `days` (all dates by default) from batches with an ID below `before`."""
        dirs_per_day = self._parts(days, before).values()
        df = self._scan(
            [batch_dir for day_dirs in dirs_per_day for batch_dir in day_dirs]
        )
        return (
            self._fold(df)
            if any(len(day_dirs) > 1 for day_dirs in dirs_per_day)
            else df
        )

    def _write(self, df: DataFrame, partition_col: str, batch_id: int) -> Calendar:
        observation = Observation()
        (
            df.hint("rebalance", self._column)
            .observe(observation, F.collect_set(self._column).alias("days"))
            .withColumns({"on": F.col(self._column), partition_col: F.lit(batch_id)})
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._folder.path, "overwrite", partitionBy=["on", partition_col])
        )
        days = Calendar(observation.get["days"])
        self._folder.mark_complete(
            f"on={day}/{partition_col}={batch_id}" for day in days
        )
        return days

    def _parts(self, days: Calendar | None, before: float) -> dict[date, list[str]]:
        """Return the active batch directories of each date partition."""
        if days is not None and not days:
            return {}
        date_glob = "*" if days is None else f"{{{','.join(map(str, days))}}}"
        dirs_by_partition = defaultdict(list)
        for partition, name in self._folder.complete_paths(f"on={date_glob}/*"):
            dirs_by_partition[partition].append(name)
        return {
            date.fromisoformat(partition.removeprefix("on=")): [
                f"{partition}/{name}" for name in _get_active_batch_dirs(names, before)
            ]
            for partition, names in dirs_by_partition.items()
        }

    def _scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder.child, batch_dirs)
        )


def _get_active_batch_dirs(completed_dirs: Iterable[str], before: float) -> list[str]:
    """Return the latest compaction and the batches after it, considering only IDs below `before`."""
    batch_ids = {"through": [], "batch": []}
    for partition_col, batch_id in (name.split("=") for name in completed_dirs):
        if int(batch_id) < before:
            batch_ids[partition_col].append(int(batch_id))
    compacted_id = max(batch_ids["through"], default=-1)
    compacted_dirs = [f"through={compacted_id}"] if compacted_id >= 0 else []
    return compacted_dirs + [
        f"batch={batch_id}"
        for batch_id in batch_ids["batch"]
        if batch_id > compacted_id
    ]


class FetchLog:
    """A log of all rows ingested from a stream, partitioned by the date of `fetched_at`.

    Without a watermark, a state store would have to retain every row indefinitely to deduplicate
    or join it. Duplicates and join matches have the same or nearby timestamps, so it is enough
    to store the rows as Parquet and read only the few date partitions relevant to each batch.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        schema_with_day = StructType(list(schema)).add("day", "date")
        self._table = DatedBatchTable(
            spark, root, schema_with_day, "day", lambda df: df.distinct()
        )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its distinct rows that appear in no earlier batch."""
        batch_df, days = self._table.add(
            df.withColumn("day", F.to_date("fetched_at")), batch_id
        )
        if batch_id:
            batch_df = find_new_items(
                batch_df, self._table.read(days, before=batch_id), batch_df.columns
            )
        return batch_df.drop("day")

    def earlier(self, df: DataFrame, batch_id: int, within: timedelta) -> DataFrame:
        """Read earlier batches' distinct rows for all dates that overlap `df`'s dates +/- `within`."""
        margin_days = ceil(within / timedelta(days=1))
        days = (
            Calendar.of(df.selectExpr("date(fetched_at) AS day"), "day")
            if batch_id
            else ()
        )
        nearby_days = Calendar(
            day + timedelta(n)
            for day in days
            for n in range(-margin_days, margin_days + 1)
        )
        return self._table.read(nearby_days, before=batch_id).drop("day")

    def read(self) -> DataFrame:
        """Read all distinct rows."""
        return self._table.read().drop("day")
