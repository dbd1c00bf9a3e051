-- The latest revision of every series and date.
SELECT series_id, day, arg_max(value, (released_at, row_id)) AS value, count(DISTINCT value) > 1 AS revised
FROM series_cells
WHERE day IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
