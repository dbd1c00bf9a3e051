"""Jobs on a stored warehouse: reports, integrity checks, repairs and ad hoc queries.

The input directory is either the output of a refresh or contains the star schema as ``stored_<name>.parquet`` tables.
All of these jobs treat it as read-only.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countyweave.operators.constraints import TableSpec
from countyweave.operators.frames import (
    count_table_rows,
    create_literal_df,
    union_with_labels,
)
from countyweave.operators.ordering import with_sequential_ids
from countyweave.plans import checks, repair, reports, requests, tables
from countyweave.session import map_in_parallel
from countyweave.settings import DEFAULT_SETTINGS
from countyweave.sources import raw
from countyweave.storage.scratch import tidies_up
from countyweave.warehouse import Warehouse, read_report_tables, read_star

MOST_AFFECTED_COUNTIES = """
SELECT * FROM (
    SELECT state_abbr, dense_rank() OVER (PARTITION BY state_abbr ORDER BY poor_mental_health_pct DESC) AS place,
           county_fips, county_name, poor_mental_health_pct
    FROM fact_mental_health JOIN dim_county USING (county_fips)
    WHERE year = :year AND poor_mental_health_pct IS NOT NULL
) WHERE place <= 3
"""


def stored_state_summary(
    spark: SparkSession,
    input_dir: str,
    state: str | None = None,
    year: str | int | None = None,
) -> DataFrame:
    """Build the state summary from a stored warehouse, reading only the requested year.

    The data is not cleaned: duplicate keys fan out in joins, and every resulting row is counted.
    """
    filters = requests.parse_arguments(spark, state, year)
    summary = reports.summarize_states(
        read_report_tables(spark, input_dir), keys_may_repeat=True
    )
    return requests.filter_summary(summary, *filters)


def stored_sheet_year_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored state summary for the default sheet year, the only year that has all measures."""
    return stored_state_summary(spark, input_dir, year=DEFAULT_SETTINGS.sheet_year)


def stored_state_response(
    spark: SparkSession,
    input_dir: str,
    state: str | None = None,
    year: str | int | None = None,
) -> DataFrame:
    """Return the HTTP status code and JSON body for a single state summary request.

    The status is 400 for a malformed argument, and 500 if the warehouse cannot be read.
    """
    request_df = requests.count_distinct_requests(
        requests.build_single_request(spark, state, year)
    )
    if request_df.first().status != "ok":
        return requests.build_bad_request_responses(request_df)
    try:
        response_df = requests.build_http_responses(
            request_df, stored_state_summary(spark, input_dir, state, year)
        )
        return create_literal_df(spark, response_df.collect(), response_df.schema)
    except (FileNotFoundError, TypeError, ValueError, PySparkException, Py4JJavaError):
        return requests.build_server_error_responses(request_df)


def stored_state_responses(
    spark: SparkSession, input_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Return the HTTP status code and JSON body for each distinct logged request, including invalid ones.

    The ``report_requests`` table is read from ``requests_dir``, which defaults to ``input_dir``.
    """
    requests_df = requests.count_distinct_requests(
        raw.read_table(spark, requests_dir or input_dir, raw.REPORT_REQUESTS)
    )
    return requests.build_http_responses(
        requests_df, stored_state_summary(spark, input_dir)
    )


def stored_county_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the county-years in a stored warehouse, with one row per overlapping CoC."""
    return reports.build_county_details(read_report_tables(spark, input_dir))


def query_warehouse(
    spark: SparkSession,
    input_dir: str,
    sql: str = MOST_AFFECTED_COUNTIES,
    values: tuple[tuple[str, str], ...] = (("year", str(DEFAULT_SETTINGS.sheet_year)),),
) -> DataFrame:
    """Run read-only Spark SQL over the star schema and any staging tables, registered by name as temp views.

    ``values`` holds (name, value) pairs that are bound to ``:name`` parameters, never interpolated into the SQL.
    Anything other than a single query is rejected. This guards against mistakes; access control is left to the cluster.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except ParseException as error:
        raise requests.InvalidArgumentError(
            "The statement has to be a single read-only query."
        ) from error
    warehouse = Warehouse(spark, input_dir)
    staging_tables = {
        name: warehouse.read(name)
        for name in tables.STAGING_SCHEMAS
        if warehouse.has(name)
    }
    for name, df in (staging_tables | read_star(spark, input_dir)).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, dict(values))


def warehouse_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count of each star schema table and whether it has been fully written."""
    warehouse = Warehouse(spark, input_dir)
    ready_tables = {
        spec.name: warehouse.table(spec)
        for spec in tables.STAR_TABLES
        if warehouse.has(spec.name)
    }
    empty_tables = {spec.name: spark.range(0) for spec in tables.STAR_TABLES}
    return count_table_rows(row_count=empty_tables | ready_tables).withColumn(
        "ready", col("table_name").isin(list(ready_tables))
    )


def verify_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stored values that violate a key, foreign key or column constraint. Empty if the warehouse is valid.

    A full refresh enforces all constraints. Reloading individual tables afterwards can break referential integrity.
    """
    return checks.stored_violations(tables.STAR_TABLES, read_star(spark, input_dir))


@tidies_up
def repair_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a repaired copy of a warehouse, quarantining invalid rows and the rows that reference them."""
    stored_tables = read_star(spark, input_dir)
    target = Warehouse(spark, output_dir)
    if target.lies_at(input_dir):
        raise requests.InvalidArgumentError(
            "The repaired warehouse needs a folder of its own."
        )
    repaired_tables, removal_counts = {}, {}

    def repair_and_write(spec: TableSpec) -> None:
        valid_df, invalid_df = repair.repair_table(
            spec, stored_tables[spec.name], repaired_tables
        )
        output_df = (
            with_sequential_ids(valid_df, spec.columns) if spec.numbered else valid_df
        )
        repaired_tables[spec.name] = target.replace(
            spec.name, output_df, spec.partition_by
        )
        removal_counts[spec.name] = repair.count_removals(
            target.quarantine(spec.name, invalid_df)
        )

    map_in_parallel(
        spark,
        repair_and_write,
        [spec for spec in tables.STAR_TABLES if not spec.references],
    )
    map_in_parallel(
        spark,
        repair_and_write,
        [spec for spec in tables.STAR_TABLES if spec.references],
    )
    row_counts = count_table_rows(
        stored_count=stored_tables, kept_count=repaired_tables
    )
    summary = row_counts.join(
        union_with_labels(removal_counts, "table_name"), "table_name"
    )
    return summary.select(
        "table_name", "stored_count", *repair.REMOVAL_REASONS, "kept_count"
    )
