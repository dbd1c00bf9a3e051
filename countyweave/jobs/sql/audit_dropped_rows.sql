SELECT source_table, coalesce(outcome, 'kept') AS outcome, count(*) AS row_count
FROM (
    SELECT 'health_measures' AS source_table,
           CASE WHEN data_value_type IS DISTINCT FROM 'Crude prevalence' THEN 'other_value_type'
                WHEN data_value IS NULL THEN 'bad_value' END AS outcome
    FROM health_cells
    UNION ALL
    SELECT 'series_observations',
           CASE WHEN series_id NOT IN ('MORTGAGE30US', 'CUSR0000SEHA') THEN 'other_series'
                WHEN day IS NULL THEN 'bad_date'
                WHEN day < DATE '2015-01-01' THEN 'before_start'
                WHEN value IS NULL THEN 'bad_value' END
    FROM series_cells
    UNION ALL
    SELECT 'county_hpi', CASE WHEN value IS NULL THEN 'bad_value' END FROM hpi_cells
    UNION ALL
    SELECT 'pit_counts', CASE WHEN year <> 2023 THEN 'other_year' WHEN NOT is_coc THEN 'bad_code' END FROM pit_cells
    UNION ALL
    SELECT 'coc_crosswalk', CASE WHEN county_fips IS NULL THEN 'no_county' WHEN percentage IS NULL THEN 'bad_value' END
    FROM crosswalk_cells
)
GROUP BY ALL
