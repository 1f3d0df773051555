SELECT {{week_of_epoch}} AS week, count(*) AS n, avg(rating) AS mean_rating
FROM ({{counted_events}})
WHERE week IS NOT NULL
GROUP BY week
