SELECT * EXCLUDE (county_fips, coc_code)
FROM county_detail
ORDER BY state_abbr, county_name, year, poor_mental_health_pct, poor_sleep_pct, housing_price_index,
         mortgage_rate_30yr, total_homeless_count, overlap_ratio
LIMIT 15
