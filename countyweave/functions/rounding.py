"""Round-half-away-from-zero expressions, built as SQL strings so they can also be used in constraint checks."""

from decimal import Decimal

# The last bits of a sum of doubles depend on row order. Pre-rounding to this many decimal places
# keeps floating-point error from breaking ties, so results don't depend on the partitioning.
PRE_ROUND_PLACES = 8


def round_to_scaled_long(value: str, places: int = 0) -> str:
    """Return SQL that pre-rounds a double, scales it by ``10**places`` and rounds to a bigint, or null on overflow.

    Pre-rounding only shifts the threshold for rounding up, so both rounding steps reduce to one addition.
    Spark's built-in ``round`` and decimal casts convert every double to a string, at four times the cost.
    """
    offset = Decimal("0.5") + Decimal("0.5").scaleb(places - PRE_ROUND_PLACES)
    return f"try_cast(({value}) * 1e{places:d} + sign({value}) * {offset}D AS bigint)"


def round_to_places(value: str, places: int) -> str:
    """Return SQL that rounds a double to ``places`` decimal places, keeping the double type."""
    return f"{round_to_scaled_long(value, places)} / 1e{places:d}"


def round_to_decimal(value: str, decimal_type: str) -> str:
    """Return SQL that rounds a double to ``decimal_type`` (precision up to 18), or null on overflow."""
    places = int(decimal_type.removesuffix(")").partition(",")[2])
    return f"try_cast({round_to_scaled_long(value, places)} * {Decimal(1).scaleb(-places):f}BD AS {decimal_type})"


def round_to_integer(value: str, integer_type: str = "int") -> str:
    """Return SQL that rounds a source value (no pre-rounding needed) to ``integer_type``, or null on overflow."""
    return f"try_cast(round({value}) AS {integer_type})"
