SELECT count(*) AS total_cocs, count(*) FILTER (coc_code IN (SELECT coc_code FROM stage_crosswalk)) AS matched_cocs
FROM (SELECT DISTINCT coc_code FROM stage_homelessness)
