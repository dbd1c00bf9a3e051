-- Raw health rows with their cells parsed.
SELECT row_id, released_at, landed_at, location_name AS county_name, state_abbr, measure_id, data_value_type,
       lpad(nullif(location_id, ''), greatest(length(location_id), 5)::INTEGER, '0') AS county_fips,
       CASE WHEN regexp_full_match(data_year, '[0-9]{4}') THEN TRY_CAST(data_year AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(data_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(data_value AS DOUBLE))
            THEN TRY_CAST(data_value AS DOUBLE) END AS data_value,
       CASE WHEN regexp_full_match(total_population, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(total_population AS DOUBLE))
            THEN TRY_CAST(total_population AS DOUBLE) END AS population
FROM health_measures
