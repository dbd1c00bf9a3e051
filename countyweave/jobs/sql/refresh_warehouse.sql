SELECT table_name, taken AS row_count, offered - taken AS rejected_count FROM star_counts
UNION ALL SELECT 'staged_health', count(*), 0 FROM stage_health
UNION ALL SELECT 'staged_housing', count(*), 0 FROM stage_housing
UNION ALL SELECT 'staged_homelessness', count(*), 0 FROM stage_homelessness
UNION ALL SELECT 'staged_crosswalk', count(*), 0 FROM stage_crosswalk
