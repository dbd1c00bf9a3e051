SELECT request_id, status, state_filter, year_filter,
       CASE WHEN status = 'ok' THEN count(state) END AS result_count,
       CASE WHEN status = 'ok' THEN coalesce(sum(county_count), 0)::BIGINT END AS county_years
FROM parsed_requests
LEFT JOIN state_summary ON state = coalesce(state_filter, state) AND year = coalesce(year_filter, year)
GROUP BY request_id, status, state_filter, year_filter
