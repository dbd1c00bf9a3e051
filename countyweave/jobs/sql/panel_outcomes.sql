-- The panel with one row per county, year and outcome that has a value.
SELECT *
FROM (SELECT county_fips, year, growth_pct,
             unnest(['poor_mental_health_pct', 'poor_sleep_pct', 'homeless_per_10k']) AS outcome,
             unnest([poor_mental_health_pct, poor_sleep_pct, homeless_per_10k]) AS value
      FROM county_year_panel)
WHERE value IS NOT NULL
