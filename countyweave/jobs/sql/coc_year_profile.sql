SELECT coc_code, year, total_homeless_count, count(county_fips) AS county_count,
       sum(poor_mental_health_pct::DOUBLE * overlap_ratio)
           / nullif(sum(overlap_ratio) FILTER (poor_mental_health_pct IS NOT NULL), 0) AS poor_mental_health_pct,
       sum(poor_sleep_pct::DOUBLE * overlap_ratio)
           / nullif(sum(overlap_ratio) FILTER (poor_sleep_pct IS NOT NULL), 0) AS poor_sleep_pct,
       sum(growth_pct::DOUBLE * overlap_ratio)
           / nullif(sum(overlap_ratio) FILTER (growth_pct IS NOT NULL), 0) AS growth_pct
FROM backfill_homelessness
LEFT JOIN load_bridge USING (coc_code)
LEFT JOIN load_fact_health USING (county_fips, year)
LEFT JOIN hpi_growth USING (county_fips, year)
GROUP BY ALL
