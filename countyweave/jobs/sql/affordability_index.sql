WITH costs AS (
    SELECT county_fips, year, mortgage_rate_30yr, mortgage_rate_30yr / 1200 AS monthly,
           housing_price_index * monthly / (1 - pow(1 + monthly, -360)) AS payment,
           CASE WHEN average_rent > 0 THEN housing_price_index / average_rent END AS price_to_rent
    FROM hpi_growth
    JOIN national_by_year USING (year)
    WHERE mortgage_rate_30yr > 0
)
SELECT this.county_fips, this.year, this.mortgage_rate_30yr, 100 * this.payment / base.payment AS payment_index,
       100 * this.price_to_rent / base.price_to_rent AS price_to_rent_index
FROM costs this
LEFT JOIN costs base ON base.county_fips = this.county_fips AND base.year = 2015
