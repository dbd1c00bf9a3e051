SELECT state_abbr, year, count(DISTINCT coc_code) AS coc_count, sum(total)::DOUBLE AS estimated_homeless_count,
       sum(sheltered)::DOUBLE AS estimated_sheltered_count,
       (sum(total - sheltered) FILTER (comparable))::DOUBLE / nullif(sum(total) FILTER (comparable), 0)::DOUBLE
           AS unsheltered_share
FROM (SELECT state_abbr, year, coc_code, overlap_ratio * total_homeless_count AS total,
             overlap_ratio * sheltered_count AS sheltered,
             count_type_flag = 'Sheltered and Unsheltered Count'
                 AND sheltered_count BETWEEN 0 AND total_homeless_count AS comparable
      FROM unpruned_bridge
      JOIN load_dim_county USING (county_fips)
      JOIN backfill_homelessness USING (coc_code))
GROUP BY ALL
