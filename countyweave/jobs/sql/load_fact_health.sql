SELECT row_number() OVER (ORDER BY county_fips, year) AS id, county_fips, year,
       stored_mental AS poor_mental_health_pct, stored_sleep AS poor_sleep_pct, data_value_type
FROM health_candidates
SEMI JOIN load_dim_county USING (county_fips)
WHERE (mental IS NULL) = (stored_mental IS NULL) AND (sleep IS NULL) = (stored_sleep IS NULL)
