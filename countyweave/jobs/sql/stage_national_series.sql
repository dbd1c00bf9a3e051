SELECT series_id, if(series_id = 'MORTGAGE30US', 'mortgage_rate_30yr', 'average_rent') AS measure_name,
       avg(value) AS value, year(day)::INTEGER AS year, NULL::VARCHAR AS county_fips,
       'national' AS rate_geography_level
FROM series_cells
WHERE series_id IN ('MORTGAGE30US', 'CUSR0000SEHA') AND day >= DATE '2015-01-01' AND value IS NOT NULL
GROUP BY series_id, year(day)
