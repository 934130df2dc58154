"""Synthetic text and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pytest

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Extra column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc piece data words lines node group distance score kept secrets a.b".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, some non-ASCII. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\n"),
    (None, generate_text(903, 40)),
    (None, None),
    (904, generate_text(904, 90)),
    (904, generate_text(904, 90)),
    (904, generate_text(905, 30)),
    (906, "日本語 \U0001f680 \x00 é"),
    (907, generate_text(907, 60_000)),
    (-1, "one"),
]


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame from the rows and add the conflicting columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return frame(spark, schema, rows).repartition(3).selectExpr("*", *extra_columns)


def assert_extra_columns_preserved(result, replaced: Iterable[str] = ()) -> None:
    table = result.toArrow()
    for name in set(CONFLICTING_COLUMNS) - set(replaced):
        assert set(table[name].to_pylist()) <= {"extra"}
    assert len(set(table.column_names)) == len(table.column_names)


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components
