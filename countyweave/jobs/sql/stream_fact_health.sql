SELECT county_fips, year, mental AS poor_mental_health_pct, sleep AS poor_sleep_pct, row_count FROM health_candidates
