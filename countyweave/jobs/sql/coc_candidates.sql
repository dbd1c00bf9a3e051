SELECT DISTINCT coc_code, coc_name FROM stage_homelessness
