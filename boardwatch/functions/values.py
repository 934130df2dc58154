"""Strict parsers for typed values. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MONEY_TYPE = "decimal(12,2)"
GROUPED_DIGITS = r"[0-9]{1,3}(?:,[0-9]{3})*+"


def _full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches, else null, which avoids a failed cast's exception."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _full_match_or_null(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def whole_number(text: Column, to: DataType | str = "int") -> Column:
    """Parse a non-negative integer consisting only of ASCII digits."""
    return _full_match_or_null(text, "[0-9]+").try_cast(to)


def dollars(text: Column) -> Column:
    """Parse a dollar amount in the job board's format, such as $120,000 or $1,234.50."""
    amount = _full_match_or_null(text, rf"\${GROUPED_DIGITS}(?:\.[0-9]{{2}})?")
    return F.translate(amount, "$,", "").try_cast(MONEY_TYPE)


def plain_amount(text: Column) -> Column:
    """Parse an amount in export format: an optional minus, up to ten digits, up to two decimals."""
    return _full_match_or_null(text, r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?").try_cast(
        MONEY_TYPE
    )
