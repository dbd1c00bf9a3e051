"""Strict parsers for the string columns of the raw tables. Invalid values become null and never raise an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, lpad, replace, when

# Spark's casts alone are too lenient: they accept 'NaN' and '1d' as numbers and '2020-7' as a date.
# A value must both match its pattern and cast successfully.
NUMBER_PATTERN = r"\A[ .+-]*[0-9][0-9 .eE+-]*\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Formats of Continuum of Care (CoC) codes and county FIPS codes.
COC_CODE_PATTERN = r"\A[A-Z]{2}-[0-9]{3}[a-z]?\z"
COUNTY_CODE_WIDTH = 5


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_number(text: Column | str) -> Column:
    """Return true only for a finite decimal number, optionally with an exponent or surrounding spaces."""
    text = as_column(text)
    return text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def parse_number(text: Column | str) -> Column:
    """Parse a string as a double."""
    text = as_column(text)
    return when(is_number(text), text.try_cast("double"))


def parse_count(text: Column | str) -> Column:
    """Parse a string as a double, ignoring comma thousands separators."""
    return parse_number(replace(text, lit(",")))


def parse_year(text: Column | str) -> Column:
    """Parse a string of exactly four digits as an int."""
    text = as_column(text)
    return when(text.rlike(YEAR_PATTERN), text.try_cast("int"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def pad_county_code(code: Column | str) -> Column:
    """Left-pad a county code with zeros. Longer codes are not truncated, and empty codes become null."""
    length = F.length(code)
    return when(length > 0, lpad(code, greatest(length, lit(COUNTY_CODE_WIDTH)), "0"))


def is_coc_code(code: Column | str) -> Column:
    """Return whether the value is a Continuum of Care code rather than a total or a footnote."""
    return as_column(code).rlike(COC_CODE_PATTERN)
