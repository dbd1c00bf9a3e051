SELECT county_fips, county_name, state_abbr, year, measure_id, data_value, data_value_type
FROM health_cells
WHERE data_value_type = 'Crude prevalence' AND data_value IS NOT NULL
