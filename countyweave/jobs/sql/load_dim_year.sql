SELECT year FROM year_candidates WHERE year IS NOT NULL
