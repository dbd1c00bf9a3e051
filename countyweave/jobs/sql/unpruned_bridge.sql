SELECT coc_code, county_fips, stored_ratio AS overlap_ratio
FROM (SELECT *, TRY_CAST(round(TRY_CAST(overlap_ratio AS DECIMAL(38, 8)), 4) AS DECIMAL(5, 4)) AS stored_ratio
      FROM stage_crosswalk)
WHERE stored_ratio IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY coc_code, county_fips) = 1
