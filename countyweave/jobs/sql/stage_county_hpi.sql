SELECT 'FHFA_HPI_COUNTY_BULK' AS series_id, 'housing_price_index' AS measure_name, value, year, county_fips,
       'county' AS rate_geography_level
FROM hpi_cells
WHERE value IS NOT NULL
