"""Document schema conventions and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key_columns() -> list[Column]:
    """Return ``doc`` and ``version``, a non-null composite join key for per-text results.

    Null IDs sort last. Rows that share an ID are distinguished by a hash of their text, so results for one text
    are never applied to another.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [doc_id.alias("doc"), xxhash64("text").alias("version")]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct, with each of ``outputs`` replacing the same-named column or appended at the end."""
    row = col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)
