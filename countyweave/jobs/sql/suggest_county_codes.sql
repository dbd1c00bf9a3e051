-- DuckDB's levenshtein counts bytes, so one edit is spelled out over characters.
WITH strays AS (
    SELECT DISTINCT county_fips AS unknown_fips, state_abbr, county_name
    FROM hpi_cells
    ANTI JOIN load_dim_county USING (county_fips)
    WHERE county_fips IS NOT NULL AND state_abbr IS NOT NULL AND county_name IS NOT NULL
), pairs AS (
    SELECT strays.*, county_fips, lower(trim(strays.county_name, ' ')) AS a, lower(trim(known.county_name, ' ')) AS b
    FROM strays
    JOIN load_dim_county known USING (state_abbr)
), closest AS (
    SELECT *, (a <> b)::INTEGER AS distance
    FROM pairs
    WHERE abs(length(a) - length(b)) <= 1
      AND list_bool_or([left(a, i) = left(b, i)
                        AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                             OR substr(a, i + 1) = substr(b, i + 2))
                        FOR i IN range(length(a) + 1)])
    QUALIFY rank() OVER (PARTITION BY unknown_fips, state_abbr, county_name ORDER BY a <> b) = 1
)
SELECT unknown_fips, state_abbr, county_name, min(county_fips) AS suggested_fips, min(distance) AS distance,
       count(county_fips) AS match_count
FROM strays
LEFT JOIN closest USING (unknown_fips, state_abbr, county_name)
GROUP BY ALL
