SELECT county_fips, year, sum(total_homeless_count * overlap_ratio)::DECIMAL(26, 4) AS estimated_homeless_count
FROM load_bridge
JOIN load_fact_homelessness USING (coc_code)
GROUP BY ALL
