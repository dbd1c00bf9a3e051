SELECT state_abbr, year, count(*) AS county_count, sum(population) AS population,
       sum(poor_mental_health_pct::DOUBLE * population)
           / nullif(sum(population) FILTER (poor_mental_health_pct IS NOT NULL), 0) AS poor_mental_health_pct,
       sum(poor_sleep_pct::DOUBLE * population)
           / nullif(sum(population) FILTER (poor_sleep_pct IS NOT NULL), 0) AS poor_sleep_pct,
       sum(growth_pct::DOUBLE * population)
           / nullif(sum(population) FILTER (growth_pct IS NOT NULL), 0) AS growth_pct,
       10000 * sum(estimated_homeless_count)
           / sum(population) FILTER (estimated_homeless_count IS NOT NULL) AS homeless_per_10k
FROM county_year_panel
WHERE population IS NOT NULL
GROUP BY GROUPING SETS ((state_abbr, year), (year))
