SELECT county_fips, count(DISTINCT health_year) AS health_years, count(DISTINCT hpi_year) AS hpi_years,
       count(DISTINCT coc_code) AS coc_count, county_fips IN (SELECT county_fips FROM load_dim_county) AS in_dimension
FROM (
    SELECT county_fips, year AS health_year FROM stage_health
    UNION ALL BY NAME SELECT county_fips, year AS hpi_year FROM stage_county_hpi
    UNION ALL BY NAME SELECT county_fips, coc_code FROM stage_crosswalk
)
WHERE county_fips IS NOT NULL
GROUP BY county_fips
