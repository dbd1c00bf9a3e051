SELECT county_fips, coc_code, county_name, state_abbr, year, poor_mental_health_pct, poor_sleep_pct,
       housing_price_index, mortgage_rate_30yr, total_homeless_count, overlap_ratio
FROM load_fact_health
JOIN load_fact_housing USING (county_fips, year)
JOIN load_dim_county USING (county_fips)
LEFT JOIN load_bridge USING (county_fips)
LEFT JOIN load_fact_homelessness USING (coc_code, year)
