-- Raw crosswalk rows with their cells parsed.
SELECT coc_number AS coc_code,
       lpad(nullif(county_fips, ''), greatest(length(county_fips), 5)::INTEGER, '0') AS county_fips,
       CASE WHEN regexp_full_match(pct_cnty_pop_coc, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(pct_cnty_pop_coc AS DOUBLE))
            THEN TRY_CAST(pct_cnty_pop_coc AS DOUBLE) END AS percentage
FROM coc_crosswalk
