"""Clean scraped string columns and cast them to a target schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from boardwatch.functions.text import clean_list, clean_text
from boardwatch.functions.values import iso_date, whole_number

Format = str | Callable[[Column], Column]


def conform_to_schema(
    df: DataFrame,
    schema: StructType | str,
    formats: Mapping[str, Format] | None = None,
    count_bad_as: str | None = None,
) -> DataFrame:
    """Cast the string columns named in `schema` to their types. Other columns pass through.

    Whitespace is collapsed first and blank strings become null. Unparseable values also become
    null, so no rows are dropped; `count_bad_as` names a column that counts such values per row.

    `formats` maps a column to a Spark date or number pattern, or to a parser function. By default,
    dates are yyyy-MM-dd, integers are plain digits and lists are comma-separated.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    is_string = {name: dtype == "string" for name, dtype in df.dtypes}
    fields = [field for field in fields if is_string.get(field.name, True)]
    formats = formats or {}
    typed = {
        f.name: _cast_column(F.col(f.name), f.dataType, formats.get(f.name))
        for f in fields
    }
    if count_bad_as:
        cast_failures = (
            (F.isnotnull(field.name) & F.isnull(typed[field.name])).cast("int")
            for field in fields
            if not isinstance(field.dataType, (StringType, ArrayType))
        )
        typed[count_bad_as] = sum(cast_failures, F.lit(0))
    return df.withColumns({f.name: clean_text(f.name) for f in fields}).withColumns(
        typed
    )


def _cast_column(text: Column, data_type: DataType, fmt: Format | None) -> Column:
    if callable(fmt):
        return fmt(text).try_cast(data_type)
    if isinstance(data_type, DateType):
        return F.try_to_date(text, fmt) if fmt else iso_date(text)
    if fmt:
        return F.try_to_number(text, F.lit(fmt)).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return whole_number(text, data_type)
    if isinstance(data_type, ArrayType):
        return clean_list(F.split(text, ",")).try_cast(data_type)
    return text.try_cast(data_type)
