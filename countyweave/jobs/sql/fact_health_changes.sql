SELECT county_fips, year,
       CASE WHEN earlier.data_value_type IS NULL THEN 'added' WHEN id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.poor_mental_health_pct AS old_mental_health_pct, later.poor_mental_health_pct AS new_mental_health_pct,
       earlier.poor_sleep_pct AS old_sleep_pct, later.poor_sleep_pct AS new_sleep_pct
FROM early_fact_health earlier
FULL JOIN load_fact_health later USING (county_fips, year)
WHERE change <> 'changed' OR old_mental_health_pct IS DISTINCT FROM new_mental_health_pct
   OR old_sleep_pct IS DISTINCT FROM new_sleep_pct
