SELECT count(*) AS cocs, min(year) AS min_year, max(year) AS max_year, sum(total_homeless_count) AS national_total
FROM stage_homelessness
