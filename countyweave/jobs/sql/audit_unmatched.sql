SELECT coc_code, coc_name FROM stage_homelessness ANTI JOIN stage_crosswalk USING (coc_code)
