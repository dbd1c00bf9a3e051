WITH yearly AS (
    SELECT coc_code, year, arg_max(coc_name, row_id) AS coc_name
    FROM pit_cells
    WHERE is_coc AND coc_name IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY coc_code ORDER BY year)
              - row_number() OVER (PARTITION BY coc_code, coc_name ORDER BY year) AS run
    FROM yearly
)
SELECT coc_code, min(year) AS valid_from, coc_name, max(year) AS last_seen,
       lead(min(year)) OVER (PARTITION BY coc_code ORDER BY min(year)) AS valid_to
FROM runs
GROUP BY coc_code, coc_name, run
