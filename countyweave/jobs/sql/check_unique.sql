SELECT table_name, coc_code, county_fips, year, count(*) AS row_count
FROM (
    SELECT 'dim_county' AS table_name, county_fips FROM county_candidates WHERE county_fips IS NOT NULL
    UNION ALL BY NAME SELECT 'dim_coc' AS table_name, coc_code FROM coc_candidates
    UNION ALL BY NAME SELECT 'bridge_coc_county' AS table_name, coc_code, county_fips FROM bridge_candidates
    UNION ALL BY NAME SELECT 'fact_homelessness' AS table_name, coc_code, year FROM homelessness_candidates
)
GROUP BY ALL
HAVING count(*) > 1
