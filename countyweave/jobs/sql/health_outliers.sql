WITH centred AS (
    SELECT county_fips, year, state_abbr, poor_mental_health_pct,
           median(poor_mental_health_pct::DECIMAL(18, 6)) OVER (PARTITION BY state_abbr, year) AS centre
    FROM load_fact_health
    JOIN load_dim_county USING (county_fips)
    WHERE poor_mental_health_pct IS NOT NULL
), spread AS (
    SELECT *, median(abs(poor_mental_health_pct - centre)) OVER (PARTITION BY state_abbr, year) AS deviation
    FROM centred
)
SELECT county_fips, year, state_abbr, poor_mental_health_pct, centre::DOUBLE AS state_median,
       deviation::DOUBLE AS median_deviation
FROM spread
WHERE deviation > 0 AND abs(poor_mental_health_pct - centre) > 5 * deviation
