SELECT coc_code, coc_name, count_type_flag, total_homeless_count, sheltered_count, year
FROM pit_cells
WHERE is_coc AND year = 2023
