SELECT table_name, column_name, if(table_name LIKE 'dim%', 'too_long', 'overflow') AS problem,
       coc_code, county_fips, year
FROM (
    SELECT 'dim_county' AS table_name, county_fips,
           unnest([if(length(rtrim(county_fips, ' ')) > 5, 'county_fips', NULL),
                   if(length(rtrim(county_name, ' ')) > 100, 'county_name', NULL),
                   if(length(rtrim(state_abbr, ' ')) > 2, 'state_abbr', NULL)]) AS column_name
    FROM county_candidates
    UNION ALL BY NAME
    SELECT 'dim_coc' AS table_name, coc_code, 'coc_name' AS column_name
    FROM coc_candidates WHERE length(rtrim(coc_name, ' ')) > 150
    UNION ALL BY NAME
    SELECT 'bridge_coc_county' AS table_name, coc_code, county_fips, 'overlap_ratio' AS column_name
    FROM bridge_candidates WHERE overlap_ratio IS NOT NULL AND stored_ratio IS NULL
    UNION ALL BY NAME
    SELECT 'fact_mental_health' AS table_name, county_fips, year,
           unnest([if(mental IS NOT NULL AND stored_mental IS NULL, 'poor_mental_health_pct', NULL),
                   if(sleep IS NOT NULL AND stored_sleep IS NULL, 'poor_sleep_pct', NULL)]) AS column_name
    FROM health_candidates
    UNION ALL BY NAME
    SELECT 'fact_housing' AS table_name, county_fips, year,
           unnest([if(stored_price IS NULL, 'housing_price_index', NULL),
                   if(rate IS NOT NULL AND stored_rate IS NULL, 'mortgage_rate_30yr', NULL),
                   if(rent IS NOT NULL AND stored_rent IS NULL, 'average_rent', NULL)]) AS column_name
    FROM housing_candidates
    UNION ALL BY NAME
    SELECT 'fact_homelessness' AS table_name, coc_code, year,
           unnest([if(total_overflows, 'total_homeless_count', NULL),
                   if(sheltered_overflows, 'sheltered_count', NULL)]) AS column_name
    FROM homelessness_candidates
)
WHERE column_name IS NOT NULL
