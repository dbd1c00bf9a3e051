"""Handle requests for the state summary, each with an optional state and year filter.

Arguments are never interpolated into SQL. They are parsed by column expressions and matched by joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    nullifzero,
    sort_array,
    struct,
    to_json,
    when,
)

from countyweave.operators.frames import create_literal_df
from countyweave.operators.skew import salted_join

STATE_ARGUMENT_PATTERN = r"\A\p{L}{2}\z"
YEAR_ARGUMENT_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
ARGUMENT_ERROR_MESSAGES = {
    "bad_state": "The state has to be two letters.",
    "bad_year": "The year has to be a whole number.",
}
# Error messages for rejected requests, in the wording that clients expect.
BAD_REQUEST_MESSAGES = {
    "bad_state": "State must be a two-letter abbreviation, such as MD or CA.",
    "bad_year": "Year must be a four digits number, such as 2023.",
}
WAREHOUSE_ERROR_MESSAGE = "The warehouse could not be read."
JSON_OPTIONS = {"ignoreNullFields": "false"}

# Struct fields are compared null-safely, so "no filter" joins like any other value.
_FILTERS_EXPR = "struct(state_filter AS state, year_filter AS year) AS filters"


class InvalidArgumentError(ValueError):
    """Raised when a state or year argument is malformed."""


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``state_arg`` and ``year_arg`` with a validation ``status`` and, if it is 'ok', the parsed filters.

    A null or empty argument means no filter, and so does the year 0. The state is case-insensitive.
    """
    state = expr("upper(nullif(state_arg, ''))")
    year = expr("nullif(year_arg, '')")
    status = (
        when(~state.rlike(STATE_ARGUMENT_PATTERN), "bad_state")
        .when(~year.rlike(YEAR_ARGUMENT_PATTERN), "bad_year")
        .otherwise("ok")
    )
    is_valid = expr("status = 'ok'")
    filters = {
        "state_filter": when(is_valid, state),
        "year_filter": when(is_valid, nullifzero(year.try_cast("bigint"))),
    }
    return (
        requests.withColumn("status", status)
        .withColumns(filters)
        .drop("state_arg", "year_arg")
    )


def build_single_request(
    spark: SparkSession, state: str | None, year: str | int | None
) -> DataFrame:
    """Build a single-row requests DataFrame from the given arguments."""
    return create_literal_df(
        spark,
        [(state, None if year is None else str(year))],
        "state_arg string, year_arg string",
    )


def parse_arguments(
    spark: SparkSession, state: str | None, year: str | int | None
) -> tuple[str | None, int | None]:
    """Parse one request's state and year filters. Raises :class:`InvalidArgumentError` if either is malformed."""
    if state is None and year is None:
        return None, None
    request = parse_requests(build_single_request(spark, state, year)).first()
    if request.status in ARGUMENT_ERROR_MESSAGES:
        raise InvalidArgumentError(ARGUMENT_ERROR_MESSAGES[request.status])
    return request.state_filter, request.year_filter


def filter_summary(
    summary: DataFrame, state: str | None, year: int | None
) -> DataFrame:
    """Return the summary rows that match the filters, sorted by state and year with nulls last."""
    if state is not None:
        summary = summary.filter(col("state") == state)
    if year is not None:
        summary = summary.filter(col("year") == year)
    return summary.orderBy(asc_nulls_last("state"), asc_nulls_last("year"))


def _explode_filter_combinations(summary: DataFrame) -> DataFrame:
    """Explode each summary row into the four ``filters`` that match it: both, state only, year only and none."""
    combinations = [
        f"struct({state} AS state, bigint({year}) AS year)"
        for state in ("state", "string(NULL)")
        for year in ("year", "NULL")
    ]
    return summary.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(combinations)}))) AS filters"
    )


def count_request_results(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each request's status and filters, with the number of matching summary rows and their county-years.

    Counts are pre-aggregated for every filter combination, so each request is a single lookup, however often it repeats.
    """
    counts_by_filter = (
        _explode_filter_combinations(summary)
        .groupBy("filters")
        .agg(
            expr("count(*) AS result_count"), expr("sum(county_count) AS county_years")
        )
    )
    parsed = parse_requests(requests.select("request_id", "state_arg", "year_arg"))
    return salted_join(
        parsed.selectExpr("*", _FILTERS_EXPR), counts_by_filter, ["filters"], "left"
    ).selectExpr(
        *parsed.columns,
        "if(status = 'ok', coalesce(result_count, 0), NULL) AS result_count",
        "if(status = 'ok', coalesce(county_years, 0), NULL) AS county_years",
    )


def build_responses(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Build one response per distinct valid filter pair: ``filters``, ``result_count`` and the rows as ``data``.

    Each ``data`` array holds at most one row per state and year, regardless of the number of counties.
    """
    distinct_filters = (
        parse_requests(requests)
        .filter("status = 'ok'")
        .selectExpr(_FILTERS_EXPR)
        .distinct()
    )
    return _with_data(distinct_filters, summary).select(
        "filters", "result_count", "data"
    )


def count_distinct_requests(requests: DataFrame) -> DataFrame:
    """Return each distinct pair of raw arguments (``typed``) with its ``request_count``, status and filters."""
    request_counts = requests.groupBy("state_arg", "year_arg").agg(
        expr("count(*) AS request_count")
    )
    return parse_requests(
        request_counts.withColumn("typed", struct("state_arg", "year_arg"))
    )


def build_http_responses(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Build ``status_code``, ``error``, ``result_count`` and ``document`` for each :func:`count_distinct_requests` row."""
    results = _with_data(
        requests.filter("status = 'ok'").selectExpr("*", _FILTERS_EXPR), summary
    )
    document = to_json(struct("filters", "result_count", "data"), JSON_OPTIONS)
    return _select_response_columns(
        results, 200, lit(None), col("result_count"), document
    ).union(build_bad_request_responses(requests))


def build_bad_request_responses(requests: DataFrame) -> DataFrame:
    """Build HTTP 400 responses for the requests with a malformed argument."""
    error = coalesce(
        *(
            when(col("status") == status, message)
            for status, message in BAD_REQUEST_MESSAGES.items()
        )
    )
    return _build_error_responses(requests.filter("status <> 'ok'"), 400, error)


def build_server_error_responses(requests: DataFrame) -> DataFrame:
    """Build HTTP 500 responses for requests that can't be served because the summary is unavailable."""
    return _build_error_responses(requests, 500, lit(WAREHOUSE_ERROR_MESSAGE))


def _build_error_responses(
    requests: DataFrame, status_code: int, error: Column
) -> DataFrame:
    return _select_response_columns(
        requests, status_code, error, lit(None), to_json(struct(error.alias("error")))
    )


def _select_response_columns(
    requests: DataFrame,
    status_code: int,
    error: Column,
    result_count: Column,
    document: Column,
) -> DataFrame:
    return requests.select(
        "typed.*",
        "request_count",
        lit(status_code).alias("status_code"),
        error.cast("string").alias("error"),
        result_count.cast("bigint").alias("result_count"),
        document.alias("document"),
    )


def _with_data(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the summary rows matching each request's ``filters`` as a sorted ``data`` array, with their ``result_count``."""
    sortable_row = struct(
        isnull("state"),
        "state",
        isnull("year"),
        "year",
        struct(*summary.columns).alias("row"),
    )
    data_by_filter = (
        _explode_filter_combinations(summary)
        .groupBy("filters")
        .agg(sort_array(collect_list(sortable_row)).row.alias("data"))
    )
    results = requests.join(data_by_filter, "filters", "left").withColumn(
        "data", expr("coalesce(data, array())")
    )
    return results.withColumn("result_count", expr("bigint(size(data))"))


def serialize_responses(responses: DataFrame) -> DataFrame:
    """Serialize each response to a JSON ``document`` with explicit nulls, alongside its filters and result count."""
    return responses.select(
        expr("filters.state AS state_filter"),
        expr("filters.year AS year_filter"),
        "result_count",
        to_json(struct("*"), JSON_OPTIONS).alias("document"),
    )
