SELECT coc_code, county_fips,
       CASE WHEN coc_code IS NOT NULL
            THEN percentage / nullif(sum(percentage) OVER (PARTITION BY coc_code), 0) END AS overlap_ratio
FROM crosswalk_cells
WHERE county_fips IS NOT NULL AND percentage IS NOT NULL
