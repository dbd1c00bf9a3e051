SELECT *
FROM coc_candidates
WHERE length(rtrim(coc_name, ' ')) <= 150
QUALIFY count(*) OVER (PARTITION BY coc_code) = 1
