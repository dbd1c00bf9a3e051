SELECT count(*) AS checked_cocs, count(*) FILTER (total NOT BETWEEN 0.999 AND 1.001) AS off_cocs
FROM (SELECT coalesce(sum(overlap_ratio), 0) AS total FROM stage_crosswalk WHERE coc_code IS NOT NULL GROUP BY coc_code)
