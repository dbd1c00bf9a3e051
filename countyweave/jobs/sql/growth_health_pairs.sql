SELECT county_fips, state_abbr, year, growth_pct AS x, poor_mental_health_pct::DOUBLE AS y
FROM load_fact_health
JOIN load_dim_county USING (county_fips)
JOIN hpi_growth USING (county_fips, year)
WHERE x IS NOT NULL AND y IS NOT NULL
