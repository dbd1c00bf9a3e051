WITH full_counts AS (
    SELECT coc_code, year, (total_homeless_count - sheltered_count)::DOUBLE AS people
    FROM backfill_homelessness
    WHERE count_type_flag = 'Sheltered and Unsheltered Count' AND sheltered_count BETWEEN 0 AND total_homeless_count
), estimates AS (
    SELECT own.*,
           CASE WHEN earlier.year = own.year THEN 'counted'
                WHEN (count_type_flag = 'Sheltered-Only Count' AND sheltered_count >= 0) IS NOT TRUE THEN 'unknown'
                WHEN earlier.year < later.year THEN 'interpolated'
                WHEN coalesce(earlier.year, later.year) IS NOT NULL THEN 'carried'
                ELSE 'unknown' END AS basis,
           CASE basis WHEN 'unknown' THEN NULL
                WHEN 'interpolated' THEN (earlier.people * (later.year - own.year)
                                          + later.people * (own.year - earlier.year)) / (later.year - earlier.year)
                ELSE coalesce(earlier.people, later.people) END AS unsheltered_count
    FROM backfill_homelessness own
    ASOF LEFT JOIN full_counts earlier ON earlier.coc_code = own.coc_code AND earlier.year <= own.year
    ASOF LEFT JOIN full_counts later ON later.coc_code = own.coc_code AND later.year >= own.year
)
SELECT coc_code, year, total_homeless_count, unsheltered_count,
       sheltered_count + unsheltered_count AS comparable_total, basis
FROM estimates
