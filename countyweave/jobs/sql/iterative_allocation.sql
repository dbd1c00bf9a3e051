WITH RECURSIVE passes AS (
    SELECT DISTINCT 0 AS pass, county_fips, NULL::BIGINT AS people, NULL::DOUBLE AS received, 1::DOUBLE AS rate
    FROM population_allocation
    UNION ALL
    SELECT pass + 1, county_fips, sum(residents)::BIGINT, sum(portion), sum(portion) / sum(residents)
    FROM (SELECT pass, county_fips, residents,
                 coalesce(total_homeless_count * (residents * rate)
                          / nullif(sum(residents * rate) OVER (PARTITION BY coc_code), 0), 0) AS portion
          FROM passes
          JOIN population_allocation USING (county_fips)
          JOIN load_fact_homelessness USING (coc_code)
          WHERE pass < 10)
    GROUP BY pass, county_fips
)
SELECT county_fips, people AS residents, received AS estimated_homeless_count, 10000 * rate AS homeless_per_10k
FROM passes
WHERE pass = 10
