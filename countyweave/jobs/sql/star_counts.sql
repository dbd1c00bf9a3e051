-- Per table of the star schema, the rows offered to it and the rows it takes.
SELECT *
FROM (VALUES
    ('dim_county', (SELECT count(*) FROM county_candidates), (SELECT count(*) FROM load_dim_county)),
    ('dim_year', (SELECT count(*) FROM year_candidates), (SELECT count(*) FROM load_dim_year)),
    ('dim_coc', (SELECT count(*) FROM coc_candidates), (SELECT count(*) FROM load_dim_coc)),
    ('bridge_coc_county', (SELECT count(*) FROM bridge_candidates), (SELECT count(*) FROM load_bridge)),
    ('fact_mental_health', (SELECT count(*) FROM health_candidates), (SELECT count(*) FROM load_fact_health)),
    ('fact_housing', (SELECT count(*) FROM housing_candidates), (SELECT count(*) FROM load_fact_housing)),
    ('fact_homelessness', (SELECT count(*) FROM homelessness_candidates), (SELECT count(*) FROM load_fact_homelessness))
) counts (table_name, offered, taken)
