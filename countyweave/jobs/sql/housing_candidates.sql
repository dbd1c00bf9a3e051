SELECT county_fips, year, 'county' AS rate_geography_level, price, rate, rent,
       TRY_CAST(round(TRY_CAST(price AS DECIMAL(38, 8)), 2) AS DECIMAL(10, 2)) AS stored_price,
       TRY_CAST(round(TRY_CAST(rate AS DECIMAL(38, 8)), 2) AS DECIMAL(5, 2)) AS stored_rate,
       TRY_CAST(round(TRY_CAST(rent AS DECIMAL(38, 8)), 2) AS DECIMAL(10, 2)) AS stored_rent
FROM (SELECT county_fips, year, avg(value) AS price FROM stage_county_hpi WHERE year IN (2022, 2023) GROUP BY ALL)
LEFT JOIN (SELECT year, mortgage_rate_30yr AS rate, average_rent AS rent FROM national_by_year) USING (year)
SEMI JOIN load_dim_county USING (county_fips)
