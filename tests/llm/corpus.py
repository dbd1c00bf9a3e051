"""Synthetic documents and helpers for the tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from countyweave.operators.frames import create_literal_df

# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = (
    "row doc version _hash _page _words _salt size digest count pool unit place outcome marks day run start "
    "item bin nearest pattern entry revealing extra rate a.b"
).split()


def random_words(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéü"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def text(seed: object, num_words: int) -> str:
    """Generate one line of space-separated random words."""
    return " ".join(random_words(seed, num_words))


# Null, empty, blank and very long texts, a duplicate row, two texts sharing an id, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, text("long", 70_000)),
    (9005, "a row that is delivered twice"),
    (9005, "a row that is delivered twice"),
    (9006, "one text under a shared id"),
    (9006, "ANOTHER 𝔴ord under\x0bit"),
    (None, "a text without an id"),
    (None, None),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns declared in ``extra_schema``."""
    return create_literal_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the clashing columns, each set to its own name, and a map column, which Spark cannot hash or compare."""
    extra_columns = [
        lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_columns, expr("map('k', 1) AS tags"))


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    """Assert that ``rows`` is non-empty and its clashing columns are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
