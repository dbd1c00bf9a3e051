SELECT coc_code, county_fips, stored_ratio AS overlap_ratio
FROM bridge_candidates
WHERE stored_ratio IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY coc_code, county_fips) = 1
