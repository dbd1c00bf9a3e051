"""Schemas, constraints and keys of the stored tables."""

from countyweave.operators.constraints import ColumnSpec, TableSpec

STAGED_HEALTH = "staged_health"
STAGED_HOUSING = "staged_housing"
STAGED_HOMELESSNESS = "staged_homelessness"
STAGED_CROSSWALK = "staged_crosswalk"

STAGING_SCHEMAS = {
    STAGED_HEALTH: (
        "county_fips string, county_name string, state_abbr string, year int, measure_id string, "
        "data_value double, data_value_type string"
    ),
    STAGED_HOUSING: (
        "series_id string, measure_name string, value double, year int, county_fips string, "
        "rate_geography_level string"
    ),
    STAGED_HOMELESSNESS: (
        "coc_code string, coc_name string, count_type_flag string, total_homeless_count double, "
        "sheltered_count double, year int"
    ),
    STAGED_CROSSWALK: "coc_code string, county_fips string, overlap_ratio double",
}

_COC = ColumnSpec("coc_code", "string", required=True, max_length=10)
_YEAR = ColumnSpec("year", "int", required=True)
_COUNTS = (
    ColumnSpec("total_homeless_count", "int"),
    ColumnSpec("sheltered_count", "int"),
)

DIM_COUNTY = TableSpec(
    "dim_county",
    (
        ColumnSpec("county_fips", "string", required=True, max_length=5),
        ColumnSpec("county_name", "string", required=True, max_length=100),
        ColumnSpec("state_abbr", "string", required=True, max_length=2),
    ),
    key=("county_fips",),
)
DIM_YEAR = TableSpec("dim_year", (_YEAR,), key=("year",))
DIM_COC = TableSpec(
    "dim_coc",
    (_COC, ColumnSpec("coc_name", "string", required=True, max_length=150)),
    key=("coc_code",),
)

# Foreign keys need no length constraint: the referenced dimension already enforces it.
_COUNTY_FK = ColumnSpec("county_fips", "string", required=True, references=DIM_COUNTY)
_COC_FK = ColumnSpec("coc_code", "string", required=True, references=DIM_COC)
_YEAR_FK = ColumnSpec("year", "int", required=True, references=DIM_YEAR)

BRIDGE = TableSpec(
    "bridge_coc_county",
    (_COC_FK, _COUNTY_FK, ColumnSpec("overlap_ratio", "decimal(5,4)", required=True)),
    key=("coc_code", "county_fips"),
)
FACT_HEALTH = TableSpec(
    "fact_mental_health",
    (
        _COUNTY_FK,
        _YEAR_FK,
        ColumnSpec("poor_mental_health_pct", "decimal(5,2)"),
        ColumnSpec("poor_sleep_pct", "decimal(5,2)"),
        ColumnSpec("data_value_type", "string", max_length=30),
    ),
    key=("county_fips", "year"),
    numbered=True,
    partition_by=("year",),
)
FACT_HOUSING = TableSpec(
    "fact_housing",
    (
        ColumnSpec("county_fips", "string", references=DIM_COUNTY),
        _YEAR_FK,
        ColumnSpec("rate_geography_level", "string", required=True, max_length=10),
        ColumnSpec("housing_price_index", "decimal(10,2)"),
        ColumnSpec("mortgage_rate_30yr", "decimal(5,2)"),
        ColumnSpec("average_rent", "decimal(10,2)"),
    ),
    key=("county_fips", "year"),
    numbered=True,
    partition_by=("year",),
    key_is_enforced=False,
)
FACT_HOMELESSNESS = TableSpec(
    "fact_homelessness",
    (_COC_FK, _YEAR_FK, *_COUNTS),
    key=("coc_code", "year"),
    numbered=True,
    partition_by=("year",),
)
FACTS = (FACT_HEALTH, FACT_HOUSING, FACT_HOMELESSNESS)
STAR_TABLES = (DIM_COUNTY, DIM_YEAR, DIM_COC, BRIDGE, *FACTS)

COUNTY_HEALTH = TableSpec(
    "county_health",
    (
        *FACT_HEALTH.fields,
        ColumnSpec("county_name", "string"),
        ColumnSpec("state_abbr", "string"),
    ),
    key=FACT_HEALTH.key,
)
HOMELESSNESS_HISTORY = TableSpec(
    "homelessness_history",
    (_COC, _YEAR, ColumnSpec("count_type_flag", "string"), *_COUNTS),
    key=("coc_code", "year"),
    partition_by=("year",),
)
