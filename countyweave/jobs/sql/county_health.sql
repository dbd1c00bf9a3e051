-- Staged health rows without those for the nation.
SELECT * FROM stage_health WHERE state_abbr IS DISTINCT FROM 'US'
