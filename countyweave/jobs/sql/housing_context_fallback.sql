WITH wanted AS (
    SELECT county_fips, state_abbr, year, unnest(['mortgage_rate_30yr', 'average_rent']) AS measure_name
    FROM load_fact_housing
    JOIN load_dim_county USING (county_fips)
), offered AS (
    SELECT listed.measure_name, year, listed.rate_geography_level AS level, value,
           CASE level WHEN 'county' THEN lpad(nullif(county_fips, ''), greatest(length(county_fips), 5)::INTEGER, '0')
                      WHEN 'state' THEN state_abbr
                      WHEN 'national' THEN 'everywhere' END AS place
    FROM series_annual_means
    JOIN series_catalog listed USING (series_id)
), applying AS (
    SELECT county_fips, year, measure_name, level, value
    FROM (SELECT *, unnest(['county', 'state', 'national']) AS level,
                 unnest([county_fips, state_abbr, 'everywhere']) AS place
          FROM wanted)
    JOIN offered USING (measure_name, year, level, place)
    QUALIFY rank() OVER (PARTITION BY county_fips, year, measure_name
                         ORDER BY list_position(['county', 'state', 'national'], level)) = 1
)
SELECT county_fips, year, measure_name, level AS rate_geography_level, count(value) AS series_count,
       avg(value) AS value
FROM wanted
LEFT JOIN applying USING (county_fips, year, measure_name)
GROUP BY ALL
