SELECT request_id, status,
       CASE WHEN status = 'ok' THEN nullif(upper(state_arg), '') END AS state_filter,
       CASE WHEN status = 'ok' THEN nullif(TRY_CAST(year_arg AS BIGINT), 0) END AS year_filter
FROM (SELECT *,
             CASE WHEN state_arg <> '' AND NOT regexp_full_match(upper(state_arg), '\p{L}{2}') THEN 'bad_state'
                  WHEN year_arg <> '' AND NOT regexp_full_match(year_arg, ' *[+-]?[0-9]{1,18} *') THEN 'bad_year'
                  ELSE 'ok' END AS status
      FROM report_requests)
