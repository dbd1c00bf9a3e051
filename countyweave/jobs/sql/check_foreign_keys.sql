SELECT table_name, column_name, orphan_value, count(*) AS row_count
FROM (
    SELECT 'staged_crosswalk' AS table_name, 'coc_code' AS column_name, coc_code AS orphan_value FROM stage_crosswalk
    UNION ALL SELECT 'staged_crosswalk', 'county_fips', county_fips FROM stage_crosswalk
    UNION ALL SELECT 'staged_health', 'county_fips', county_fips FROM county_health
    UNION ALL SELECT 'staged_health', 'year', year::VARCHAR FROM county_health
    UNION ALL SELECT 'staged_housing', 'county_fips', county_fips FROM stage_housing WHERE year IN (2022, 2023)
    UNION ALL SELECT 'staged_housing', 'year', year::VARCHAR FROM stage_housing WHERE year IN (2022, 2023)
    UNION ALL SELECT 'staged_homelessness', 'coc_code', coc_code FROM stage_homelessness
    UNION ALL SELECT 'staged_homelessness', 'year', year::VARCHAR FROM stage_homelessness
)
ANTI JOIN (
    SELECT 'coc_code' AS column_name, coc_code AS orphan_value FROM load_dim_coc
    UNION ALL SELECT 'county_fips', county_fips FROM load_dim_county
    UNION ALL SELECT 'year', year::VARCHAR FROM load_dim_year
) USING (column_name, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
