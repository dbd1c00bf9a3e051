SELECT county_fips, year, count(*) AS coc_count, sum(total * overlap_ratio) AS estimated_homeless_count
FROM (SELECT coc_code, year, arg_max(total_homeless_count, (landed_at, row_id)) AS total
      FROM pit_cells
      WHERE is_coc AND total_homeless_count IS NOT NULL
      GROUP BY ALL)
JOIN load_bridge USING (coc_code)
GROUP BY ALL
