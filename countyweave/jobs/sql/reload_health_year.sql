SELECT * FROM early_fact_health WHERE year <> 2023
UNION ALL
SELECT * EXCLUDE (id) FROM load_fact_health WHERE year = 2023
