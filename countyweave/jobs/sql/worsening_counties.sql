WITH county_years AS (
    SELECT county_fips, year, poor_mental_health_pct AS mental, housing_price_index AS price
    FROM load_fact_health
    JOIN hpi_growth USING (county_fips, year)
)
SELECT state_abbr,
       row_number() OVER (PARTITION BY state_abbr ORDER BY b.mental - a.mental DESC, county_fips)::INTEGER AS place,
       county_fips, (b.mental - a.mental)::DECIMAL(6, 2) AS mental_health_change, b.price / a.price AS price_ratio
FROM county_years a
JOIN county_years b USING (county_fips)
JOIN load_dim_county USING (county_fips)
WHERE a.year = 2019 AND b.year = 2023 AND b.mental > a.mental AND b.price > a.price
QUALIFY place <= 10
