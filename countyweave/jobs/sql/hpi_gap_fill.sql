WITH calendar AS (
    SELECT county_fips, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM hpi_growth
    GROUP BY county_fips
)
SELECT calendar.county_fips, calendar.year,
       a.housing_price_index * pow(b.housing_price_index / a.housing_price_index,
                                   (calendar.year - a.year) / greatest(b.year - a.year, 1)) AS housing_price_index,
       a.year < calendar.year AS filled
FROM calendar
ASOF JOIN hpi_growth a ON a.county_fips = calendar.county_fips AND calendar.year >= a.year
ASOF JOIN hpi_growth b ON b.county_fips = calendar.county_fips AND calendar.year <= b.year
