SELECT coc_code, coc_name, county_fips, overlap_ratio, total_homeless_count, sheltered_count
FROM stage_homelessness
JOIN stage_crosswalk USING (coc_code)
ORDER BY ALL
LIMIT 10
