SELECT * FROM stage_national_series
UNION ALL
SELECT * FROM stage_county_hpi
