SELECT DISTINCT county_fips, county_name, state_abbr FROM county_health
