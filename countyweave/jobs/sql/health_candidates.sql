SELECT *,
       TRY_CAST(round(TRY_CAST(mental AS DECIMAL(38, 8)), 2) AS DECIMAL(5, 2)) AS stored_mental,
       TRY_CAST(round(TRY_CAST(sleep AS DECIMAL(38, 8)), 2) AS DECIMAL(5, 2)) AS stored_sleep
FROM (SELECT county_fips, year, data_value_type, count(*) AS row_count,
             avg(data_value) FILTER (measure_id = 'MHLTH') AS mental,
             avg(data_value) FILTER (measure_id = 'SLEEP') AS sleep
      FROM county_health
      WHERE county_fips IS NOT NULL AND year IS NOT NULL AND measure_id IS NOT NULL
      GROUP BY ALL)
