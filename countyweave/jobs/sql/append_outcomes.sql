WITH offered(table_name, place_code, year, is_known) AS (
    SELECT 'fact_mental_health', county_fips, year, county_fips IN (SELECT county_fips FROM stored_dim_county)
    FROM load_fact_health
    UNION ALL
    SELECT 'fact_housing', county_fips, year, county_fips IN (SELECT county_fips FROM stored_dim_county)
    FROM load_fact_housing
    UNION ALL
    SELECT 'fact_homelessness', coc_code, year, coc_code IN (SELECT coc_code FROM stored_dim_coc)
    FROM backfill_homelessness
), held(table_name, place_code, year, id) AS (
    SELECT 'fact_mental_health', county_fips, year, id FROM stored_fact_mental_health
    UNION ALL
    SELECT 'fact_housing', county_fips, year, id FROM stored_fact_housing
    UNION ALL
    SELECT 'fact_homelessness', coc_code, year, id FROM stored_fact_homelessness
), judged AS (
    SELECT table_name, place_code, year,
           CASE WHEN is_known IS NOT TRUE THEN 'unknown_place'
                WHEN (year IN (SELECT year FROM stored_dim_year)) IS NOT TRUE THEN 'unknown_year'
                WHEN is_held THEN 'already_stored'
                ELSE 'appended' END AS outcome
    FROM offered
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (id), true AS is_held FROM held) USING (table_name, place_code, year)
)
SELECT judged.*,
       if(outcome = 'appended', coalesce(last_id, 0), NULL)
           + row_number() OVER (PARTITION BY table_name, outcome ORDER BY place_code, year) AS id
FROM judged
LEFT JOIN (SELECT table_name, max(id) AS last_id FROM held GROUP BY ALL) USING (table_name)
