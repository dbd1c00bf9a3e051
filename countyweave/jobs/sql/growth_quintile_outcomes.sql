SELECT year, quintile, count(*) AS county_count, min(growth_pct) AS min_growth_pct, max(growth_pct) AS max_growth_pct,
       avg(poor_mental_health_pct) AS poor_mental_health_pct, avg(poor_sleep_pct) AS poor_sleep_pct,
       avg(homeless_per_10k) AS homeless_per_10k
FROM (SELECT *, (5 * (row_number() OVER (PARTITION BY year ORDER BY growth_pct, county_fips) - 1)
                 // count(*) OVER (PARTITION BY year) + 1)::INTEGER AS quintile
      FROM county_year_panel
      WHERE growth_pct IS NOT NULL)
GROUP BY ALL
