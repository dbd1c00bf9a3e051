SELECT coc_code, year, count_type_flag, total AS total_homeless_count, sheltered AS sheltered_count
FROM rounded_counts
WHERE NOT total_overflows AND NOT sheltered_overflows
QUALIFY count(*) OVER (PARTITION BY coc_code, year) = 1
