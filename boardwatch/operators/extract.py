"""Extract records and links from captured pages without shuffling their HTML."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from boardwatch.functions.text import clean_list, clean_text, empty_to_null
from boardwatch.functions.urls import resolve_url
from boardwatch.operators import markup
from boardwatch.operators.markup import Tag, element_reader

# Pickle the parser module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


class Pattern(NamedTuple):
    """Selector that extracts the single capture group of a Java regex from the raw HTML."""

    regex: str
    every: bool = False


Selector = Tag | Pattern


def extract_fields(pages: DataFrame, fields: Mapping[str, Selector]) -> DataFrame:
    """Replace the `html` column with one column per selector, null where nothing matches.

    Whitespace in element text is collapsed, and blank text is treated as missing. All tag
    selectors share one parse per page, and regex patterns run entirely in the JVM. Filter rows and
    drop unused columns first: Spark cannot push filters or projections below a tag selector.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    tags = {name: tag for name, tag in fields.items() if isinstance(tag, Tag)}
    extracted = pages.select(
        "*",
        *(
            _extract_pattern(fields[name]).alias(name)
            for name in fields
            if name not in tags
        ),
    )
    if tags:
        extracted = _read_elements(extracted, tags)
    field_cols = (
        _clean_field(name, tags[name]).alias(name) if name in tags else name
        for name in fields
    )
    return extracted.select(*passthrough_cols, *field_cols)


def extract_links(pages: DataFrame, selector: Tag) -> DataFrame:
    """Explode each page into one row per matching element with an href, dropping `html`.

    Adds `pos` (zero-based, in document order), `link_url` (resolved against the page's `url`)
    and `link_text`.
    """
    tag = selector._replace(having="href", every=True)
    extracted = _read_elements(
        pages, {"href": tag._replace(attribute="href"), "text": tag}
    )
    passthrough_cols = [name for name in pages.columns if name != "html"]
    links = extracted.select(
        *passthrough_cols,
        F.posexplode(F.arrays_zip("href", "text")).alias("pos", "link"),
    )
    return links.select(
        *passthrough_cols,
        "pos",
        resolve_url(F.col("url"), F.col("link.href")).alias("link_url"),
        clean_text("link.text").alias("link_text"),
    )


def _extract_pattern(pattern: Pattern) -> Column:
    if pattern.every:
        return F.nullif(
            F.regexp_extract_all("html", F.lit(pattern.regex), 1), F.array()
        )
    return empty_to_null(F.regexp_extract("html", pattern.regex, 1))


def _clean_field(name: str, tag: Tag) -> Column:
    if not tag.reads_text:
        return F.col(name)
    return clean_list(name) if tag.every else clean_text(name)


def _read_elements(pages: DataFrame, tags: Mapping[str, Tag]) -> DataFrame:
    """Replace `html` with each tag's raw values. Other columns pass through as Arrow buffers."""
    schema = StructType([field for field in pages.schema if field.name != "html"])
    for name, tag in tags.items():
        schema.add(
            StructField(name, ArrayType(StringType()) if tag.every else StringType())
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_page = element_reader(list(tags.values()))
        for batch in batches:
            parsed = [parse_page(html.as_py() or "") for html in batch.column("html")]
            result = batch.drop_columns("html")
            for index, (name, tag) in enumerate(tags.items()):
                if tag.every:
                    values = pa.array(
                        [page[index] for page in parsed], pa.list_(pa.string())
                    )
                else:
                    values = pa.array(
                        [(page[index] or [None])[0] for page in parsed], pa.string()
                    )
                result = result.append_column(name, values)
            yield result

    return pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse_batches, schema
    )
