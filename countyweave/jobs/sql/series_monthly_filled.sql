WITH observed AS (
    SELECT series_id, date_trunc('month', day)::DATE AS month, avg(value) AS value
    FROM current_observations
    GROUP BY ALL
), calendar AS (
    SELECT series_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM observed
    GROUP BY series_id
)
SELECT calendar.series_id, month_start, value, date_diff('month', month, month_start)::INTEGER AS months_stale,
       value / nullif(lag(value, 12) OVER (PARTITION BY calendar.series_id ORDER BY month_start), 0) AS year_ratio
FROM calendar
ASOF JOIN observed ON calendar.series_id = observed.series_id AND month_start >= month
