SELECT *
FROM county_candidates
WHERE length(rtrim(county_fips, ' ')) <= 5 AND length(rtrim(county_name, ' ')) <= 100
  AND length(rtrim(state_abbr, ' ')) <= 2
QUALIFY count(*) OVER (PARTITION BY county_fips) = 1
