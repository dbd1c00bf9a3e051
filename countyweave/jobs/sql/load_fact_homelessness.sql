SELECT row_number() OVER (ORDER BY coc_code, year) AS id, *
FROM (SELECT coc_code, year, total AS total_homeless_count, sheltered AS sheltered_count
      FROM homelessness_candidates
      WHERE NOT total_overflows AND NOT sheltered_overflows
      QUALIFY count(*) OVER (PARTITION BY coc_code, year) = 1)
