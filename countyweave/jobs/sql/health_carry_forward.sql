SELECT this.county_fips, this.year,
       arg_max(recent.poor_mental_health_pct, recent.year) AS poor_mental_health_pct,
       max(recent.year) FILTER (recent.poor_mental_health_pct IS NOT NULL) AS mental_health_year,
       arg_max(recent.poor_sleep_pct, recent.year) AS poor_sleep_pct,
       max(recent.year) FILTER (recent.poor_sleep_pct IS NOT NULL) AS sleep_year
FROM load_fact_health this
JOIN load_fact_health recent
  ON recent.county_fips = this.county_fips AND recent.year BETWEEN this.year - 2 AND this.year
GROUP BY ALL
