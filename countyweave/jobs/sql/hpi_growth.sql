WITH indexes AS (
    SELECT county_fips, year, round(TRY_CAST(avg(value) AS DECIMAL(38, 8)), 2)::DOUBLE AS price
    FROM stage_county_hpi
    WHERE county_fips IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
    HAVING price > 0 AND price < 100000000
)
SELECT this.county_fips, this.year, this.price AS housing_price_index,
       round(TRY_CAST(100 * (this.price / previous.price - 1) AS DECIMAL(38, 8)), 4)::DOUBLE AS growth_pct,
       round(TRY_CAST(100 * this.price / base.price AS DECIMAL(38, 8)), 4)::DOUBLE AS rebased_index
FROM indexes this
LEFT JOIN indexes previous ON previous.county_fips = this.county_fips AND previous.year = this.year - 1
LEFT JOIN indexes base ON base.county_fips = this.county_fips AND base.year = 2015
