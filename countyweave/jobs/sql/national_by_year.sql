SELECT year, avg(value) FILTER (measure_name = 'mortgage_rate_30yr') AS mortgage_rate_30yr,
       avg(value) FILTER (measure_name = 'average_rent') AS average_rent
FROM stage_national_series
GROUP BY year
