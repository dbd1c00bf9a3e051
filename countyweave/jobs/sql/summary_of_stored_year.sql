-- Means are taken in whole cents, because DuckDB would average decimals as doubles.
WITH county_years AS (
    SELECT state_abbr AS state, year, county_fips, estimated_homeless_count,
           [poor_mental_health_pct, poor_sleep_pct, housing_price_index, mortgage_rate_30yr, average_rent] AS measures
    FROM stored_fact_mental_health
    JOIN stored_dim_county USING (county_fips)
    LEFT JOIN stored_fact_housing USING (county_fips, year)
    LEFT JOIN (SELECT county_fips, year, sum(total_homeless_count * overlap_ratio) AS estimated_homeless_count
               FROM stored_bridge_coc_county
               JOIN stored_fact_homelessness USING (coc_code)
               GROUP BY ALL) USING (county_fips, year)
    WHERE year = 2023
), sums AS (
    SELECT state, year, slot, (sum(measures[slot]) * 100)::HUGEINT AS cents, count(measures[slot]) AS n
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS slot FROM county_years)
    GROUP BY ALL
), means AS (
    SELECT state, year, list((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DOUBLE / 100 ORDER BY slot) AS mean
    FROM sums
    GROUP BY ALL
)
SELECT means.state, means.year, count(DISTINCT county_fips) AS county_count, mean[1] AS average_poor_mental_health_pct,
       mean[2] AS average_poor_sleep_pct, mean[3] AS average_housing_price_index, mean[4] AS mortgage_rate_30yr,
       mean[5] AS average_rent, round(sum(estimated_homeless_count), 2)::DOUBLE AS estimated_homeless_count
FROM county_years
JOIN means ON means.state IS NOT DISTINCT FROM county_years.state
GROUP BY means.state, means.year, mean
