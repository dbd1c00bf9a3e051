SELECT county_fips, year, measure_id, data_value_type, data_value, row_id
FROM health_cells
WHERE county_fips IS NOT NULL AND year IS NOT NULL AND measure_id IS NOT NULL AND data_value_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY county_fips, year, measure_id, data_value_type
                           ORDER BY released_at DESC, row_id DESC) = 1
    AND data_value IS NOT NULL
