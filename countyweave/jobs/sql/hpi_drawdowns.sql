WITH falls AS (
    SELECT trough.county_fips, trough.year AS trough_year, max(earlier.housing_price_index) AS peak,
           arg_max(earlier.year, (earlier.housing_price_index, earlier.year)) AS peak_year,
           round((100 * (1 - trough.housing_price_index / peak))::DECIMAL(38, 8), 4)::DOUBLE AS drawdown_pct
    FROM hpi_growth trough
    JOIN hpi_growth earlier ON earlier.county_fips = trough.county_fips AND earlier.year < trough.year
    WHERE earlier.housing_price_index > trough.housing_price_index
    GROUP BY trough.county_fips, trough.year, trough.housing_price_index
)
SELECT county_fips, peak_year, trough_year, drawdown_pct,
       (SELECT min(year)
        FROM hpi_growth later
        WHERE later.county_fips = falls.county_fips AND year > trough_year AND housing_price_index >= peak
       ) AS recovery_year
FROM falls
QUALIFY row_number() OVER (PARTITION BY county_fips ORDER BY drawdown_pct DESC, trough_year) = 1
