"""File formats and the read and write options needed for lossless round trips."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 with a header. A null is an empty field and the empty string is "". Setting `lineSep`
# explicitly prevents line breaks inside values from being normalized.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV, **_TIMESTAMP_OPTIONS},
}
FORMATS = tuple(_WRITE_OPTIONS)


def write_options(fmt: str) -> dict[str, str]:
    """Return the writer options for Parquet, JSON Lines or CSV."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}: expected one of {FORMATS}")
    return dict(_WRITE_OPTIONS[fmt])


def read_options(fmt: str) -> dict[str, str]:
    """Return the reader options for files written with `write_options`."""
    if fmt != "csv":
        return {}
    # Spark also reads "" as null unless `nullValue` is a sentinel that never occurs in the data.
    return {**_CSV, "multiLine": "true", "nullValue": uuid4().hex}


def write_files(
    df: DataFrame, folder: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Overwrite `<folder>/<name>` with `df` and read it back. The rest of `folder` is unchanged."""
    path = f"{folder}/{name}"
    df.write.save(path, fmt, "overwrite", **write_options(fmt))
    return df.sparkSession.read.load(path, fmt, df.schema, **read_options(fmt))
