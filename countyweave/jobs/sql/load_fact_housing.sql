SELECT row_number() OVER (ORDER BY county_fips, year) AS id, county_fips, year, rate_geography_level,
       stored_price AS housing_price_index, stored_rate AS mortgage_rate_30yr, stored_rent AS average_rent
FROM housing_candidates
SEMI JOIN load_dim_year USING (year)
WHERE stored_price IS NOT NULL AND (rate IS NULL) = (stored_rate IS NULL) AND (rent IS NULL) = (stored_rent IS NULL)
