SELECT table_name, row_count, if(table_name IN ('staged_health', 'staged_housing'), 1, 2) AS written_by_run
FROM refresh_warehouse
