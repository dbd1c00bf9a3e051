SELECT table_name, offered AS candidate_count, offered - taken AS rejected_count, published,
       if(published, taken, 0) AS stored_count
FROM (SELECT *, bool_and(offered = taken) OVER () AS published FROM star_counts)
