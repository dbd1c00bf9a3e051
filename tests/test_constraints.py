"""Test table constraint validation and rejection reasons."""

import pytest

from countyweave.operators.constraints import (
    OVERFLOW,
    TOO_LONG,
    ColumnSpec,
    Load,
    TableSpec,
    find_orphan_keys,
)
from countyweave.operators.frames import create_literal_df
from tests.support import assert_same_rows

SPEC = TableSpec(
    "prices",
    (
        ColumnSpec("code", "string", required=True, max_length=3),
        ColumnSpec("region", "string"),
        ColumnSpec("price", "decimal(4,2)"),
    ),
    key=("code",),
)
INPUT_SCHEMA = "code string, region string, price double"
VALIDATION_CASES = [
    (("a", "north", 1.005), None),
    (("bcd  ", None, None), None),
    ((None, "north", 500.0), "missing: code"),
    (("long", "north", 500.0), "too_long: code"),
    (("c", "north", 99.995), "overflow: price"),
    (("c", "north", 99.994), None),
    (("d", "North", 1.0), "orphan: region"),
    (("e", "north", 1.0), "repeated_key"),
    (("e", "north", 1.0), "repeated_key"),
    (("f", "north", 1.0), "repeated_key"),
    (("f", None, 2.0), "repeated_key"),
]


@pytest.fixture
def load(spark) -> Load:
    regions_df = create_literal_df(spark, [("north",), ("south",)], "region string")
    return Load(
        SPEC,
        create_literal_df(spark, [row for row, _ in VALIDATION_CASES], INPUT_SCHEMA),
        {"region": regions_df},
    )


def test_accepted_rows_are_cast_to_declared_types(load):
    assert load.accepted.dtypes == [
        (column.name, column.type) for column in SPEC.fields
    ]
    assert_same_rows(
        load.accepted,
        [("a", "north", 1.01), ("bcd  ", None, None), ("c", "north", 99.99)],
    )


def test_rejected_rows_preserve_values_and_report_first_violation(load):
    assert_same_rows(
        load.rejected, [(*row, reason) for row, reason in VALIDATION_CASES if reason]
    )


def test_violations_list_every_invalid_column(load):
    violations_df = load.violations(TOO_LONG, OVERFLOW).select("code", "column_name")
    assert_same_rows(
        violations_df,
        [("long", "code"), ("long", "price"), (None, "price"), ("c", "price")],
    )


def test_nulls_are_counted_per_required_column(load):
    assert_same_rows(load.null_counts(), [("code", len(VALIDATION_CASES), 1)])


def test_null_foreign_keys_are_not_orphans(load):
    assert_same_rows(
        find_orphan_keys(load.candidates, load.parents), [("region", "North", 1)]
    )


def test_incompatible_column_type_raises_type_error(spark):
    load = Load(
        SPEC, create_literal_df(spark, [], "code string, region string, price string")
    )
    with pytest.raises(TypeError, match="price is string"):
        load.accepted.collect()


def test_missing_columns_are_listed_in_error(spark):
    with pytest.raises(ValueError, match="region, price"):
        Load(SPEC, create_literal_df(spark, [], "code string")).accepted.collect()
