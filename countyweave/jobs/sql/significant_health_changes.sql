WITH intervals AS (
    SELECT DISTINCT row_id, TRY_CAST(low_confidence_limit AS DOUBLE) AS low,
           TRY_CAST(high_confidence_limit AS DOUBLE) AS high
    FROM health_measures
    WHERE regexp_full_match(COLUMNS('confidence_limit'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
), newest AS (
    SELECT *
    FROM health_cells
    WHERE data_value_type = 'Crude prevalence' AND measure_id IN ('MHLTH', 'SLEEP')
      AND state_abbr IS DISTINCT FROM 'US' AND county_fips IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY county_fips, year, measure_id ORDER BY released_at DESC, row_id DESC) = 1
)
SELECT county_fips, year, measure_id, data_value, lag(year) OVER series AS previous_year,
       data_value - lag(data_value) OVER series AS change
FROM newest
JOIN intervals USING (row_id)
WHERE data_value BETWEEN low AND high AND isfinite(low) AND isfinite(high)
WINDOW series AS (PARTITION BY county_fips, measure_id ORDER BY year)
QUALIFY low > lag(high) OVER series OR high < lag(low) OVER series
