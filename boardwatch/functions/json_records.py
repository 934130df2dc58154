"""Strict parsing of JSON objects. A type mismatch in one field does not affect the others."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is wrapped in an envelope and followed by its own checksum, which the parser reaches only if
    nothing trails the first value.
    """
    checksum = F.md5(text)
    envelope = F.concat(
        F.lit('[{"body":'), text, F.lit(',"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(envelope, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    fields = F.get(parsed, 0)
    is_valid_envelope = (F.size(fields) == 2) & (fields["seal"] == checksum)
    return F.coalesce(text.rlike(r"\A\s*\{") & is_valid_envelope, F.lit(False))


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the fields in `schema`, a struct whose leaf fields are VARIANT."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_string(value: Column) -> Column:
    """Cast a VARIANT to string. Return null unless it is a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column, to: str) -> Column:
    """Cast a VARIANT to the numeric type `to`. Return null unless it is a JSON number in range."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(to)
    )
