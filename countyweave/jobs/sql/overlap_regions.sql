-- Each member passes its region on to its neighbours until none learns of a smaller one.
WITH RECURSIVE links AS (
    SELECT DISTINCT ['coc', coc_code] AS coc, ['county', county_fips] AS county
    FROM stage_crosswalk
    WHERE overlap_ratio > 0
), neighbours AS (
    SELECT coc AS member, county AS neighbour FROM links
    UNION ALL
    SELECT county, coc FROM links
), regions (member, region_id) USING KEY (member) AS (
    SELECT DISTINCT coc, coc[2] FROM links
    UNION ALL
    SELECT neighbour, min(regions.region_id)
    FROM regions
    JOIN neighbours USING (member)
    LEFT JOIN recurring.regions known ON known.member = neighbour
    WHERE known.region_id IS NULL OR regions.region_id < known.region_id
    GROUP BY neighbour
)
SELECT member[1] AS member_type, member[2] AS member_code, region_id,
       count(*) FILTER (member[1] = 'coc') OVER (PARTITION BY region_id) AS coc_count,
       count(*) FILTER (member[1] = 'county') OVER (PARTITION BY region_id) AS county_count
FROM regions
