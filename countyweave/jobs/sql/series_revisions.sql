SELECT series_id, count(*) AS date_count, count(revision) AS revised_dates, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_absolute_revision, max(abs(revision)) AS largest_revision
FROM (SELECT series_id,
             nullif(last(value ORDER BY released_at, row_id) - first(value ORDER BY released_at, row_id), 0) AS revision
      FROM series_cells
      WHERE day IS NOT NULL AND value IS NOT NULL
      GROUP BY series_id, day)
GROUP BY series_id
