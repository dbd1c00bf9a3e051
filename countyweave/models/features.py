"""Feature engineering. To avoid leakage, each row's features use only data available before its outcome."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log1p,
    regr_slope,
    when,
)

from countyweave.operators.frames import pivot_mean
from countyweave.operators.ordering import with_row_numbers
from countyweave.operators.skew import salted_join
from countyweave.plans.health import filter_county_measurements
from countyweave.plans.homelessness import COC_YEAR
from countyweave.plans.star import COUNTY_YEAR
from countyweave.settings import SHELTERED_ONLY

MENTAL_HEALTH_FEATURES = ["years_on", "growth", "usual_growth", "log_population"]
HOMELESSNESS_FEATURES = [
    "above_recent",
    "above_usual",
    "drift",
    "sheltered_only",
    "growth_pct",
]
PRICE_GROWTH_FEATURES = [
    "growth_pct",
    "growth_before",
    "growth_two_before",
    "usual_growth",
]

# Maximum number of measure features. Measures beyond this limit share a feature with an earlier measure.
MEASURE_FEATURES = 512


def build_mental_health_examples(panel: DataFrame, test_year: int) -> DataFrame:
    """Return county-years through the test year with the ``actual`` and ``previous`` year's poor mental health rate."""
    county_window = Window.partitionBy("county_fips")
    mean_growth = expr(f"avg(if(year < {test_year:d}, growth_pct, NULL))").over(
        county_window
    )
    labelled = panel.filter(
        f"year <= {test_year:d} AND poor_mental_health_pct IS NOT NULL"
    )
    return labelled.select(
        *COUNTY_YEAR,
        expr("poor_mental_health_pct AS actual"),
        F.max("poor_mental_health_pct")
        .over(county_window.orderBy("year").rangeBetween(-1, -1))
        .alias("previous"),
        expr(f"year - {test_year:d} AS years_on"),
        coalesce("growth_pct", mean_growth).alias("growth"),
        mean_growth.alias("usual_growth"),
        expr("ln(population) AS log_population"),
    )


def aggregate_non_sleep_measures(health: DataFrame) -> DataFrame:
    """Return the mean ``value`` per county, year and measure, excluding all variants of the sleep measure."""
    measurements = filter_county_measurements(health).filter(
        "NOT contains(upper(measure_id), 'SLEEP')"
    )
    return measurements.groupBy(*COUNTY_YEAR, "measure_id").agg(
        expr("avg(data_value) AS value")
    )


def build_sleep_examples(
    fact_health: DataFrame, measures: DataFrame, test_year: int
) -> tuple[DataFrame, list[str]]:
    """Return county-year examples with the ``actual`` poor sleep rate, if published, and the feature names.

    The features are the year and all other measures, however sparse. Missing values are imputed with the
    county's mean for that measure.
    """
    numbered = with_row_numbers(
        measures.select("measure_id").distinct(), [], ["measure_id"]
    )
    slots = numbered.selectExpr(
        "measure_id", f"(position - 1) % {MEASURE_FEATURES} AS slot"
    )
    names = {
        slot: f"measure_{slot + 1}"
        for slot in range(min(slots.count(), MEASURE_FEATURES))
    }
    examples = fact_health.selectExpr(
        *COUNTY_YEAR,
        "double(poor_sleep_pct) AS actual",
        f"year - {test_year:d} AS years_on",
    )
    if names:
        county_window = Window.partitionBy("county_fips")
        wide = pivot_mean(
            salted_join(measures, slots, ["measure_id"]),
            COUNTY_YEAR,
            "slot",
            "value",
            names,
        )
        imputed = wide.withColumns(
            {
                name: coalesce(name, avg(name).over(county_window))
                for name in names.values()
            }
        )
        examples = examples.join(imputed, COUNTY_YEAR, "left")
    return examples, ["years_on", *names.values()]


def build_homelessness_examples(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return CoC-year examples labelled by whether the count ``rose`` the next calendar year (null if missing).

    Counts are noisy, so one above the CoC's earlier counts tends to revert to the mean, and a
    sheltered-only count is usually followed by a larger full count.
    """
    coc_window = Window.partitionBy("coc_code").orderBy("year")
    total = col("total_homeless_count")
    log_count = log1p(greatest(total, lit(0)))
    sheltered_only = col("count_type_flag").eqNullSafe(SHELTERED_ONLY)
    log_full_count = when(~sheltered_only & (total > 0), log_count)
    counts = history.filter(total.isNotNull()).join(
        profiles.select(*COC_YEAR, "growth_pct"), COC_YEAR, "left"
    )
    return counts.select(
        *COC_YEAR,
        (F.max(total).over(coc_window.rangeBetween(1, 1)) > total).alias("rose"),
        (log_count - avg(log_full_count).over(coc_window.rangeBetween(-2, 0))).alias(
            "above_recent"
        ),
        (log_count - avg(log_full_count).over(coc_window.rangeBetween(-6, 0))).alias(
            "above_usual"
        ),
        regr_slope(log_full_count, col("year")).over(coc_window).alias("drift"),
        sheltered_only.cast("double").alias("sheltered_only"),
        "growth_pct",
    )


def build_price_growth_examples(growth: DataFrame) -> DataFrame:
    """Return county-years with non-null growth, with lag features and the next year's growth as ``actual``."""
    county_window = Window.partitionBy("county_fips").orderBy("year")
    lag_1, lag_2, lead_1 = (
        F.max("growth_pct").over(county_window.rangeBetween(n, n)) for n in (-1, -2, 1)
    )
    return growth.filter("growth_pct IS NOT NULL").select(
        *COUNTY_YEAR,
        lead_1.alias("actual"),
        "growth_pct",
        coalesce(lag_1, "growth_pct").alias("growth_before"),
        coalesce(lag_2, lag_1, "growth_pct").alias("growth_two_before"),
        avg("growth_pct").over(county_window).alias("usual_growth"),
    )
