-- The health fact, without ids, from the rows that had landed by July 2024.
WITH early AS (
    SELECT *
    FROM health_cells
    WHERE landed_at < TIMESTAMP '2024-07-01' AND data_value_type = 'Crude prevalence' AND data_value IS NOT NULL
      AND state_abbr IS DISTINCT FROM 'US'
), counties AS (
    SELECT county_fips
    FROM early
    WHERE length(rtrim(county_fips, ' ')) <= 5 AND length(rtrim(county_name, ' ')) <= 100
      AND length(rtrim(state_abbr, ' ')) <= 2
    GROUP BY county_fips
    HAVING count(DISTINCT (county_name, state_abbr)) = 1
), means AS (
    SELECT county_fips, year, data_value_type, avg(data_value) FILTER (measure_id = 'MHLTH') AS mental,
           avg(data_value) FILTER (measure_id = 'SLEEP') AS sleep
    FROM early
    JOIN counties USING (county_fips)
    WHERE year IS NOT NULL AND measure_id IS NOT NULL
    GROUP BY ALL
)
SELECT county_fips, year,
       TRY_CAST(round(TRY_CAST(mental AS DECIMAL(38, 8)), 2) AS DECIMAL(5, 2)) AS poor_mental_health_pct,
       TRY_CAST(round(TRY_CAST(sleep AS DECIMAL(38, 8)), 2) AS DECIMAL(5, 2)) AS poor_sleep_pct, data_value_type
FROM means
WHERE (mental IS NULL) = (poor_mental_health_pct IS NULL) AND (sleep IS NULL) = (poor_sleep_pct IS NULL)
