"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardwatch.sources.tables import SCHEMAS


def day(number: int) -> date:
    """Return the given day of January 2024. Out-of-range values roll over into other months."""
    return date(2024, 1, 1) + timedelta(number - 1)


def make_timestamp(number: int, hours: float = 0) -> datetime:
    return datetime.combine(day(number), time()) + timedelta(hours=hours)


def markers(*days: int) -> list[dict]:
    """Build one capture_markers row per argument, with landed_at increasing in argument order."""
    return [
        {
            "marker_id": i,
            "snapshot_date": day(number),
            "path": "run",
            "landed_at": make_timestamp(60, i),
        }
        for i, number in enumerate(days)
    ]


def captures(first_page_id: int, **jobs_by_day: str) -> list[dict]:
    """Build job_snapshots rows from keyword arguments, e.g. d1="ab" for jobs a and b on day 1."""
    jobs = [(int(name[1:]), key) for name, keys in jobs_by_day.items() for key in keys]
    return [
        {"page_id": page_id, "snapshot_date": day(number), "job_key": key}
        for page_id, (number, key) in enumerate(jobs, first_page_id)
    ]


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_tables(output_dir: Path, **tables) -> str:
    """Append one Parquet file to each named table and create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
            pq.write_table(arrow_table(schema, tables.get(name, [])), part_file)
    return str(output_dir)


def evaluate(spark, expression, values, schema: str = "value STRING") -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    inputs = [value if isinstance(value, tuple) else (value,) for value in values]
    indexed_df = frame(
        spark, f"n INT, {schema}", [(n, *row) for n, row in enumerate(inputs)]
    )
    # Force a shuffle so the optimizer cannot evaluate the expression locally and bypass codegen.
    result_df = indexed_df.repartition(2).select("n", expression)
    return [result for _, result in sorted(rows_of(result_df))]


def rows_of(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_rows_equal(result, expected) -> None:
    """Assert that rows match in any order, including duplicates. Compare floats approximately."""
    actual, expected = rows_of(result), sort_rows(expected)
    assert actual == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows_equal(result, rows_of(expected))


def executed_plan(result) -> str:
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def write_long_postings(
    output_dir: Path, days: int = 8, jobs: int = 40
) -> tuple[str, int]:
    """Write synthetic jobs with long descriptions, one file per day. Job 0 appears twice per day.

    Returns the data directory and the size in bytes of one day's descriptions, one per job.
    """
    description = "lorem ipsum " * 1000
    for number in range(1, days + 1):
        rows = captures(1000 * number, **{f"d{number}": [*map(str, range(jobs)), "0"]})
        write_tables(
            output_dir,
            job_snapshots=[row | {"description": description} for row in rows],
        )
    data_dir = write_tables(output_dir, capture_markers=markers(*range(1, days + 1)))
    return data_dir, jobs * len(description)


@contextmanager
def shuffle_sizes():
    """Record the uncompressed size in bytes of each shuffle for DataFrames written in the block."""
    sizes = []

    def instrument_write(original_write):
        def measure_and_write(writer, *args, **kwargs):
            df = writer._df
            df.collect()
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plan = explain(df._jdf.queryExecution(), "formatted")
            for size, unit in re.findall(
                r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", plan
            ):
                sizes.append(float(size) * 1024 ** "BKMG".index(unit))
            original_write(writer, *args, **kwargs)

        return measure_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in "save", "parquet":
            patch.setattr(
                DataFrameWriter,
                method,
                instrument_write(getattr(DataFrameWriter, method)),
            )
        yield sizes
