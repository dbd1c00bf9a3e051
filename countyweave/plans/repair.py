"""Repair stored tables by removing duplicates and rows that violate constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from countyweave.operators.constraints import (
    MISSING,
    ORPHAN,
    REPEATED_KEY,
    TOO_LONG,
    Load,
    TableSpec,
)
from countyweave.operators.frames import union_by_name
from countyweave.storage.scratch import materialize

DUPLICATE = "copy"
REMOVAL_REASONS = {
    "invalid_count": (MISSING, TOO_LONG),
    "orphan_count": (ORPHAN,),
    "copy_count": (DUPLICATE,),
    "conflict_count": (REPEATED_KEY,),
}


class RepairResult(NamedTuple):
    """The ``kept`` and ``removed`` rows of a repair. Each removed row has a ``reason`` and a ``row_count``."""

    kept: DataFrame
    removed: DataFrame


def repair_table(
    spec: TableSpec, df: DataFrame, repaired_dims: Mapping[str, DataFrame]
) -> RepairResult:
    """Remove, in order, invalid rows, orphans with no match in ``repaired_dims``, duplicates and key conflicts.

    Surrogate ids are ignored. Distinct rows that share a key are all removed, as there is no basis for choosing one.
    """
    parents = {
        name: repaired_dims[parent.name] for name, parent in spec.references.items()
    }
    validated = Load(
        spec.with_inherited_limits(),
        df.select(spec.columns),
        parents,
        keys_are_unique=True,
    ).screened
    row_counts = materialize(
        validated.groupBy(validated.columns).agg(expr("count(*) AS row_count")),
        spec.name,
    )
    valid = row_counts.filter("reason IS NULL")
    duplicates = valid.filter("row_count > 1").withColumns(
        {"reason": lit(DUPLICATE), "row_count": col("row_count") - 1}
    )
    deduplicated = Load(
        spec, valid.select(spec.columns), keys_are_unique=not spec.key_is_enforced
    )
    conflicts = deduplicated.rejected.selectExpr("*", "1L AS row_count")
    return RepairResult(
        deduplicated.accepted,
        union_by_name([row_counts.filter("reason IS NOT NULL"), duplicates, conflicts]),
    )


def count_removals(removed: DataFrame) -> DataFrame:
    """Return a single row with the number of rows removed by each of the four repair steps."""
    reason_code = substring_index("reason", ":", 1)
    totals = {
        name: F.sum(when(reason_code.isin(*codes), col("row_count")))
        for name, codes in REMOVAL_REASONS.items()
    }
    return removed.agg(
        *(coalesce(total, lit(0)).alias(name) for name, total in totals.items())
    )
