SELECT date_trunc('week', released_at)::DATE AS week_start, state_abbr, count(*) AS row_count,
       count(*) - count(data_value) AS bad_value_count,
       count(*) FILTER (landed_at > released_at + INTERVAL 168 HOUR) AS late_count
FROM health_cells
GROUP BY ALL
