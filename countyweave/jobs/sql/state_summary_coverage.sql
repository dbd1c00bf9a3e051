SELECT state_abbr AS state, year, count(*) AS county_count, count(poor_mental_health_pct) AS mental_health_counties,
       count(poor_sleep_pct) AS sleep_counties, count(housing_price_index) AS price_counties,
       count(estimated_homeless_count) AS homelessness_counties
FROM load_fact_health
JOIN load_dim_county USING (county_fips)
LEFT JOIN load_fact_housing USING (county_fips, year)
LEFT JOIN county_allocation USING (county_fips, year)
GROUP BY ALL
