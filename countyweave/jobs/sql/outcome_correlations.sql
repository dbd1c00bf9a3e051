WITH pairs AS (
    SELECT outcome, lag_years, later.year, earlier.growth_pct AS x, value AS y, round(value, 8) AS settled
    FROM (SELECT *, unnest([0, 1, 2]) AS lag_years FROM panel_outcomes) later
    JOIN hpi_growth earlier ON earlier.county_fips = later.county_fips AND earlier.year = later.year - lag_years
    WHERE earlier.growth_pct IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY outcome, lag_years, year ORDER BY x),
           by_y AS (PARTITION BY outcome, lag_years, year ORDER BY settled)
)
SELECT outcome, lag_years, year, county_count, if(usable, linear, NULL) AS pearson, if(usable, ranks, NULL) AS spearman
FROM (SELECT outcome, lag_years, year, count(*) AS county_count, corr(x, y) AS linear, corr(x_rank, y_rank) AS ranks,
             count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT settled) > 1 AS usable
      FROM ranked
      GROUP BY ALL)
