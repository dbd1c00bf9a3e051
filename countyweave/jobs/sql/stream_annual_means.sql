SELECT series_id, year(day)::INTEGER AS year, avg(value) AS value, count(*) AS date_count,
       count(*) FILTER (revised) AS revised_dates
FROM current_observations
WHERE day >= DATE '2015-01-01'
GROUP BY ALL
