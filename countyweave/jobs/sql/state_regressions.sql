SELECT state_abbr, year, n AS county_count, if(usable, b, NULL) AS slope, if(usable, a, NULL) AS intercept,
       if(usable AND y_varies, r * r, NULL) AS r_squared,
       CASE WHEN usable THEN if(y_varies, sqrt(abs(1 - r * r) / (n - 2)) * spread_ratio, 0) END AS slope_error
FROM (SELECT state_abbr, year, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, corr(y, x) AS r,
             stddev(y) / stddev(x) AS spread_ratio, count(*) >= 3 AND count(DISTINCT x) > 1 AS usable,
             count(DISTINCT y) > 1 AS y_varies
      FROM growth_health_pairs
      GROUP BY ALL)
