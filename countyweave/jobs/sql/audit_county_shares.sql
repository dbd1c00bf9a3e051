SELECT county_fips, count(*) AS coc_count, round(sum(percentage), 4) AS covered_pct,
       CASE WHEN covered_pct < 99 THEN 'under' WHEN covered_pct > 101 THEN 'over' ELSE 'complete' END AS status
FROM (SELECT county_fips, coc_code, max(percentage) AS percentage
      FROM crosswalk_cells
      WHERE county_fips IS NOT NULL AND coc_code IS NOT NULL AND percentage IS NOT NULL
      GROUP BY ALL)
GROUP BY county_fips
