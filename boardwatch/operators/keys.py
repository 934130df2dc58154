"""Assign captured items a key that is stable across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.urls import TRACKING_PARAMETERS, canonical_url, is_web_url


def assign_key(
    df: DataFrame,
    url_col: str = "url",
    drop_params: Sequence[str] = TRACKING_PARAMETERS,
    key_col: str = "job_key",
) -> tuple[DataFrame, DataFrame]:
    """Validate URLs and return a pair of DataFrames: valid rows and rejected rows.

    Valid rows get the canonical URL in `key_col`. Rejected rows get a `reject_reason`:
    "missing" for a null or empty URL, otherwise "invalid".
    """
    url = F.col(url_col)
    is_valid = is_web_url(url)
    reject_reason = F.when(url != "", "invalid").otherwise("missing")
    return (
        df.where(is_valid).withColumn(key_col, canonical_url(url, drop_params)),
        df.where(~is_valid).withColumn("reject_reason", reject_reason),
    )
