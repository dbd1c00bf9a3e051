SELECT *, TRY_CAST(round(TRY_CAST(overlap_ratio AS DECIMAL(38, 8)), 4) AS DECIMAL(5, 4)) AS stored_ratio
FROM stage_crosswalk
SEMI JOIN load_dim_county USING (county_fips)
SEMI JOIN load_dim_coc USING (coc_code)
