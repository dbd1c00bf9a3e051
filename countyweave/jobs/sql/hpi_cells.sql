-- Raw price index rows with their cells parsed.
SELECT state_abbr, county_name,
       lpad(nullif(fips_code, ''), greatest(length(fips_code), 5)::INTEGER, '0') AS county_fips,
       CASE WHEN regexp_full_match(hpi_year, '[0-9]{4}') THEN TRY_CAST(hpi_year AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(hpi, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(hpi AS DOUBLE))
            THEN TRY_CAST(hpi AS DOUBLE) END AS value
FROM county_hpi
