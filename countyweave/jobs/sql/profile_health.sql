SELECT measure_id, count(*) AS row_count, count(DISTINCT county_fips) AS county_count,
       min(year) AS min_year, max(year) AS max_year
FROM stage_health
GROUP BY ALL
