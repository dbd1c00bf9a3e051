-- The CoC lines of all sheets with their counts as 32-bit whole numbers.
SELECT coc_code, year, count_type_flag,
       TRY_CAST(round(total_homeless_count) AS INTEGER) AS total,
       TRY_CAST(round(sheltered_count) AS INTEGER) AS sheltered,
       total_homeless_count IS NOT NULL AND total IS NULL AS total_overflows,
       sheltered_count IS NOT NULL AND sheltered IS NULL AS sheltered_overflows
FROM pit_cells
WHERE is_coc
