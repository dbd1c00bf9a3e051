SELECT row_number() OVER (ORDER BY year >= 2023, county_fips, year) AS id, * EXCLUDE (id) FROM load_fact_health
