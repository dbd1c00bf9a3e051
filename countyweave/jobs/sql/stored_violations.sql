WITH everything AS (
    SELECT 'dim_county' AS table_name, ['county_fips', 'county_name', 'state_abbr'] AS required, 'county_fips' AS key, *
    FROM stored_dim_county
    UNION ALL BY NAME
    SELECT 'dim_year' AS table_name, ['year'] AS required, 'year' AS key, * FROM stored_dim_year
    UNION ALL BY NAME
    SELECT 'dim_coc' AS table_name, ['coc_code', 'coc_name'] AS required, 'coc_code' AS key, * FROM stored_dim_coc
    UNION ALL BY NAME
    SELECT 'bridge_coc_county' AS table_name, ['coc_code', 'county_fips', 'overlap_ratio'] AS required,
           'coc_code,county_fips' AS key, *
    FROM stored_bridge_coc_county
    UNION ALL BY NAME
    SELECT 'fact_mental_health' AS table_name, ['id', 'county_fips', 'year'] AS required, 'county_fips,year' AS key, *
    FROM stored_fact_mental_health
    UNION ALL BY NAME
    SELECT 'fact_housing' AS table_name, ['id', 'year', 'rate_geography_level'] AS required, 'id' AS key, *
    FROM stored_fact_housing
    UNION ALL BY NAME
    SELECT 'fact_homelessness' AS table_name, ['id', 'coc_code', 'year'] AS required, 'coc_code,year' AS key, *
    FROM stored_fact_homelessness
), cells AS (
    SELECT table_name, required, key, cell[1] AS column_name, cell[2] AS value, cell[3]::INTEGER AS longest
    FROM (SELECT *, unnest([
              ['county_fips', county_fips, '5'], ['county_name', county_name, '100'], ['state_abbr', state_abbr, '2'],
              ['coc_code', coc_code, '10'], ['coc_name', coc_name, '150'], ['data_value_type', data_value_type, '30'],
              ['rate_geography_level', rate_geography_level, '10'], ['id', id::VARCHAR], ['year', year::VARCHAR],
              ['overlap_ratio', overlap_ratio::VARCHAR], ['coc_code,county_fips', coc_code || ',' || county_fips],
              ['county_fips,year', county_fips || ',' || year], ['coc_code,year', coc_code || ',' || year]]) AS cell
          FROM everything)
), findings AS (
    SELECT *, 'missing' AS problem FROM cells WHERE value IS NULL AND list_contains(required, column_name)
    UNION ALL
    SELECT *, 'too_long' FROM cells WHERE length(rtrim(value, ' ')) > longest
    UNION ALL
    SELECT *, 'orphan'
    FROM cells
    ANTI JOIN (SELECT column_name, value FROM cells WHERE table_name LIKE 'dim%') USING (column_name, value)
    WHERE value IS NOT NULL AND column_name IN ('county_fips', 'coc_code', 'year')
    UNION ALL
    SELECT *, 'repeated'
    FROM cells
    WHERE value IS NOT NULL AND column_name IN ('id', key)
    QUALIFY count(*) OVER (PARTITION BY table_name, column_name, value) > 1
)
SELECT table_name, column_name, problem, value, count(*) AS row_count FROM findings GROUP BY ALL
