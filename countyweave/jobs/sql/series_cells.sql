-- Raw observations with their cells parsed.
SELECT row_id, released_at, series_id,
       CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date >= '0001'
            THEN TRY_CAST(obs_date AS DATE) END AS day,
       CASE WHEN regexp_full_match(obs_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(obs_value AS DOUBLE))
            THEN TRY_CAST(obs_value AS DOUBLE) END AS value
FROM series_observations
