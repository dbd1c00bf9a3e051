"""Test the raw value parsing, rounding and aggregate functions."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import expr

from countyweave.functions import aggregates, parsing, rounding
from countyweave.operators.frames import create_literal_df
from tests.awkward import BAD_COCS, BAD_DATES, BAD_YEARS, BAD_NUMBERS


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = create_literal_df(spark, [(value,) for value in values], f"cell {data_type}")
    return dict(df.select("cell", function("cell")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parsing.parse_number,
            {
                "17": 17.0,
                " -1.5 ": -1.5,
                "+.5": 0.5,
                "5.": 5.0,
                "4.1e-03": 0.0041,
                "1E308": 1e308,
            },
        ),
        (
            parsing.parse_number,
            dict.fromkeys([*BAD_NUMBERS, "Infinity", "1 2", "--1", "9" * 50_000 + "x"]),
        ),
        (
            parsing.parse_count,
            {
                "1,000": 1000.0,
                "1,217.5": 1217.5,
                "1,2,3": 123.0,
                ",": None,
                "n/a": None,
            },
        ),
        (
            parsing.parse_year,
            dict.fromkeys([*BAD_YEARS, "202 ", "-202", "1e03", "202."])
            | {"2023": 2023, "0999": 999},
        ),
        (
            parsing.parse_date,
            dict.fromkeys([*BAD_DATES, "2023-02-29"])
            | {"2024-02-29": date(2024, 2, 29)},
        ),
        (
            parsing.pad_county_code,
            {"1001": "01001", "59": "00059", "123456": "123456", "1E003": "1E003"},
        ),
        (
            parsing.pad_county_code,
            {" 1": "000 1", "": None, None: None, "é1": "000é1", "ééé": "00ééé"},
        ),
        (
            parsing.is_coc_code,
            dict.fromkeys(BAD_COCS, False)
            | {None: None, "AA-500": True, "AA-501b": True},
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_strict_regardless_of_ansi_mode(
    spark, conf, function, expected, ansi
):
    conf({"spark.sql.ansi.enabled": ansi})
    assert apply_to_values(spark, function, expected) == expected


def test_parse_number_matches_reference_regex_on_all_short_inputs(spark):
    values = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- d", repeat=length)
    ]
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    expected = {
        value: float(value) if number_pattern.fullmatch(value) else None
        for value in values
    }
    assert apply_to_values(spark, parsing.parse_number, values) == expected


def test_decimals_round_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: "1.01",
        -1.005: "-1.01",
        6.624999999999: "6.63",
        6.6249999: "6.62",
        999.994: "999.99",
    }
    expected = {value: Decimal(text) for value, text in expected.items()}
    expected |= dict.fromkeys([999.995, 1e300, float("inf")])
    actual = apply_to_values(
        spark,
        lambda column: expr(rounding.round_to_decimal(column, "decimal(5,2)")),
        expected,
        "double",
    )
    assert actual == expected


@pytest.mark.parametrize("places", [0, 2, 4])
def test_round_to_places_matches_two_step_decimal_rounding(spark, places):
    rng = random.Random(places)
    unscaled_values = [
        rng.randrange(10**digits) for digits in range(10) for _ in range(99)
    ]
    ties = [
        Decimal(10 * unscaled + 5).scaleb(-places - 1) for unscaled in unscaled_values
    ]
    near_ties = [
        tie - Decimal(delta)
        for tie in ties
        if tie < 10_000
        for delta in ("1e-12", "4e-9", "6e-9", "1e-7")
    ]
    values = [
        sign * float(value)
        for value in [*ties, *near_ties, *(tie / 7 for tie in ties)]
        for sign in (1, -1)
    ]

    def round_twice(value: float) -> float:
        pre_rounded = Decimal(repr(value)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return float(pre_rounded.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))

    actual = apply_to_values(
        spark,
        lambda column: expr(rounding.round_to_places(column, places)),
        values,
        "double",
    )
    assert actual == {value: round_twice(value) for value in values}


def test_round_to_integer_rounds_half_away_from_zero(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49: 0,
        2147483647.4: 2147483647,
        2147483647.5: None,
        -2147483648.5: None,
    }
    assert (
        apply_to_values(
            spark,
            lambda column: expr(rounding.round_to_integer(column)),
            expected,
            "double",
        )
        == expected
    )


def test_exact_mean_avoids_double_rounding_near_tie(spark):
    df = spark.range(20_001).selectExpr("if(id < 10000, 1.01BD, 1.00BD) AS value")
    assert df.agg(aggregates.exact_mean("value")).first()[0] == Decimal("1.00")


def test_weighted_mean_excludes_weights_of_null_values(spark):
    rows = [
        ("a", 1.0, 1.0),
        ("a", 4.0, 2.0),
        ("a", None, 9.0),
        ("b", 1.0, 0.0),
        ("c", None, 1.0),
    ]
    grouped = create_literal_df(spark, rows, "g string, v double, w double").groupBy(
        "g"
    )
    means_df = grouped.agg(aggregates.weighted_mean("v", "w"))
    assert dict(means_df.collect()) == {"a": 3.0, "b": None, "c": None}


def test_pearson_is_null_for_constant_column(spark):
    assert spark.range(5).agg(aggregates.pearson("id", "7")).first()[0] is None
