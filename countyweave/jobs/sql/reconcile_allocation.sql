SELECT *, CASE WHEN total_homeless_count IS NULL THEN 'no_count'
               WHEN staged_pairs = 0 THEN 'no_crosswalk'
               WHEN loaded_pairs < staged_pairs THEN 'pairs_dropped'
               WHEN unallocated <> 0 THEN 'rounding'
               ELSE 'complete' END AS status
FROM (
    SELECT coc_code, year, total_homeless_count,
           coalesce(staged, 0) AS staged_pairs, coalesce(loaded, 0) AS loaded_pairs,
           (total_homeless_count * coalesce(ratio, 0))::DECIMAL(26, 4) AS allocated,
           (total_homeless_count - allocated)::DECIMAL(26, 4) AS unallocated
    FROM load_fact_homelessness
    LEFT JOIN (SELECT coc_code, count(*) AS staged FROM stage_crosswalk GROUP BY ALL) USING (coc_code)
    LEFT JOIN (SELECT coc_code, count(*) AS loaded, sum(overlap_ratio) AS ratio FROM load_bridge GROUP BY ALL)
        USING (coc_code)
)
