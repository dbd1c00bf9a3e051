SELECT county_fips, year, state_abbr, poor_mental_health_pct::DOUBLE AS poor_mental_health_pct,
       poor_sleep_pct::DOUBLE AS poor_sleep_pct, housing_price_index, growth_pct, mortgage_rate_30yr, average_rent,
       population, estimated_homeless_count, 10000 * estimated_homeless_count / population AS homeless_per_10k
FROM load_fact_health
JOIN load_dim_county USING (county_fips)
LEFT JOIN hpi_growth USING (county_fips, year)
LEFT JOIN national_by_year USING (year)
LEFT JOIN (SELECT county_fips, year, max(population) AS population FROM health_cells WHERE population > 0 GROUP BY ALL)
    USING (county_fips, year)
LEFT JOIN (SELECT county_fips, year, sum(overlap_ratio * total_homeless_count)::DOUBLE AS estimated_homeless_count
           FROM load_bridge JOIN backfill_homelessness USING (coc_code) GROUP BY ALL)
    USING (county_fips, year)
