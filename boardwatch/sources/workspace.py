"""Room for intermediate tables, in the shared folder named by `spark.checkpoint.dir`.

Every run takes new folders there and removes nothing; expire them with the storage's own rules.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path that all executors can access."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _default_local_dir()
    return f"{shared_dir.rstrip('/')}/boardwatch/{purpose}-{uuid4().hex}"


@cache
def _default_local_dir() -> str:
    """Return a temp directory for local mode with no checkpoint directory set, as in tests."""
    return Path(tempfile.mkdtemp(prefix="boardwatch-")).as_uri()


def save(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    This truncates its lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics, where estimates would blow up in iterative joins.
    """
    path = new_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    saved_df = save(rows.observe(observation, count_expr.alias("rows")))
    return saved_df, observation.get["rows"]


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the block."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when each query ends instead of on garbage collection."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about `n_bytes`. A task holds several copies of its batch."""
    return configured(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(n_bytes))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block, so that several outputs can reuse it.

    Lineage is preserved, so the blocks of a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
