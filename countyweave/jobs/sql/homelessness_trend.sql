WITH changes AS (
    SELECT this.coc_code, this.year, this.total_homeless_count,
           this.sheltered_count / nullif(this.total_homeless_count, 0) AS sheltered_share,
           this.total_homeless_count::BIGINT - previous.total_homeless_count AS change
    FROM backfill_homelessness this
    LEFT JOIN backfill_homelessness previous
      ON previous.coc_code = this.coc_code AND previous.year = this.year - 1
     AND previous.count_type_flag = this.count_type_flag
)
SELECT * EXCLUDE (run), (row_number() OVER (PARTITION BY coc_code, run ORDER BY year) - 1)::INTEGER AS rising_years
FROM (SELECT *, sum(if(change > 0, 0, 1)) OVER (PARTITION BY coc_code ORDER BY year) AS run FROM changes)
