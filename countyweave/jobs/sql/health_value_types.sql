SELECT county_fips, year, measure_id,
       avg(data_value) FILTER (data_value_type = 'Crude prevalence') AS crude_pct,
       avg(data_value) FILTER (data_value_type = 'Age-adjusted prevalence') AS age_adjusted_pct,
       count(*) FILTER (data_value_type = 'Crude prevalence') AS crude_rows,
       count(*) FILTER (data_value_type = 'Age-adjusted prevalence') AS age_adjusted_rows
FROM health_cells
WHERE data_value_type IN ('Crude prevalence', 'Age-adjusted prevalence') AND data_value IS NOT NULL
  AND county_fips IS NOT NULL AND year IS NOT NULL AND measure_id IS NOT NULL AND state_abbr IS DISTINCT FROM 'US'
GROUP BY ALL
