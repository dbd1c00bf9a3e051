SELECT series_id, year(day)::INTEGER AS year, measure_name, rate_geography_level, avg(value) AS value,
       count(*) AS observation_count, count(DISTINCT month(day)) AS month_count
FROM series_cells
LEFT JOIN series_catalog USING (series_id)
WHERE day >= DATE '2015-01-01' AND value IS NOT NULL
GROUP BY ALL
