SELECT table_name, column_name, candidate_count, candidate_count - filled AS null_count
FROM (
    SELECT 'dim_county', 'county_fips', count(*), count(county_fips) FROM county_candidates
    UNION ALL SELECT 'dim_county', 'county_name', count(*), count(county_name) FROM county_candidates
    UNION ALL SELECT 'dim_county', 'state_abbr', count(*), count(state_abbr) FROM county_candidates
    UNION ALL SELECT 'dim_year', 'year', count(*), count(year) FROM year_candidates
    UNION ALL SELECT 'dim_coc', 'coc_code', count(*), count(coc_code) FROM coc_candidates
    UNION ALL SELECT 'dim_coc', 'coc_name', count(*), count(coc_name) FROM coc_candidates
    UNION ALL SELECT 'bridge_coc_county', 'coc_code', count(*), count(coc_code) FROM bridge_candidates
    UNION ALL SELECT 'bridge_coc_county', 'county_fips', count(*), count(county_fips) FROM bridge_candidates
    UNION ALL SELECT 'bridge_coc_county', 'overlap_ratio', count(*), count(overlap_ratio) FROM bridge_candidates
    UNION ALL SELECT 'fact_mental_health', 'county_fips', count(*), count(county_fips) FROM health_candidates
    UNION ALL SELECT 'fact_mental_health', 'year', count(*), count(year) FROM health_candidates
    UNION ALL SELECT 'fact_housing', 'year', count(*), count(year) FROM housing_candidates
    UNION ALL SELECT 'fact_housing', 'rate_geography_level', count(*), count(rate_geography_level) FROM housing_candidates
    UNION ALL SELECT 'fact_homelessness', 'coc_code', count(*), count(coc_code) FROM homelessness_candidates
    UNION ALL SELECT 'fact_homelessness', 'year', count(*), count(year) FROM homelessness_candidates
) counts (table_name, column_name, candidate_count, filled)
