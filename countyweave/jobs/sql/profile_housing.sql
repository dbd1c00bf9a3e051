SELECT measure_name, rate_geography_level, count(*) AS row_count, min(year) AS min_year, max(year) AS max_year
FROM stage_housing
GROUP BY ALL
