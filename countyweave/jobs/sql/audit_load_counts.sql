SELECT (SELECT count(*) FROM stage_health) AS health_rows,
       (SELECT count(DISTINCT county_fips) FROM stage_health) AS health_counties,
       (SELECT coalesce(list_sort(list(DISTINCT year)), []) FROM stage_health WHERE year IS NOT NULL) AS health_years,
       (SELECT count(*) FROM stage_national_series) AS national_year_rows,
       (SELECT count(*) FROM stage_county_hpi) AS hpi_rows,
       (SELECT count(DISTINCT county_fips) FROM stage_county_hpi) AS hpi_counties,
       (SELECT count(*) FROM stage_homelessness) AS homelessness_rows,
       (SELECT count(*) FROM stage_crosswalk) AS pairs_before,
       (SELECT count(*) FROM bridge_candidates) AS pairs_after
