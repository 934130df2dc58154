"""Strict parsing of individual CSV records.

Spark's CSV reader accepts stray and unclosed quotes, which in this data indicate a truncated line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def csv_fields(line: Column) -> Column:
    """Split a record into unquoted fields (null if empty). Return null for malformed quoting."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(~field.isin("", '""'), unquoted)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )
