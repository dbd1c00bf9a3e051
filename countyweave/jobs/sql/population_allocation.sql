WITH pairs AS (
    SELECT coc_code, county_fips, total_homeless_count::HUGEINT AS total,
           TRY_CAST(round(TRY_CAST(population * percentage / 100 AS DECIMAL(38, 8))) AS BIGINT) AS residents
    FROM load_bridge
    JOIN (SELECT coc_code, county_fips, max(percentage) AS percentage FROM crosswalk_cells GROUP BY ALL)
        USING (coc_code, county_fips)
    JOIN (SELECT county_fips, max(population) AS population FROM health_cells WHERE population > 0 GROUP BY ALL)
        USING (county_fips)
    JOIN load_fact_homelessness USING (coc_code)
    WHERE total_homeless_count >= 0 AND residents BETWEEN 1 AND 1000000000
), quotas AS (
    SELECT *, total * residents // sum(residents) OVER coc AS whole, total * residents % sum(residents) OVER coc AS rest
    FROM pairs
    WINDOW coc AS (PARTITION BY coc_code)
)
SELECT coc_code, county_fips, residents,
       (whole + (row_number() OVER (PARTITION BY coc_code ORDER BY rest DESC, county_fips)
                 <= total - sum(whole) OVER (PARTITION BY coc_code))::INTEGER)::BIGINT AS allocated_count
FROM quotas
