-- Raw homelessness lines with their cells parsed.
SELECT row_id, landed_at, sheet_year AS year, coc_number AS coc_code, coc_name, count_types AS count_type_flag,
       coalesce(regexp_full_match(coc_number, '[A-Z]{2}-[0-9]{3}[a-z]?'), false) AS is_coc,
       CASE WHEN regexp_full_match(total, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(total AS DOUBLE))
            THEN TRY_CAST(total AS DOUBLE) END AS total_homeless_count,
       CASE WHEN regexp_full_match(sheltered, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(sheltered AS DOUBLE))
            THEN TRY_CAST(sheltered AS DOUBLE) END AS sheltered_count
FROM (SELECT *, replace(overall_homeless, ',', '') AS total, replace(sheltered_total_homeless, ',', '') AS sheltered
      FROM pit_counts)
