SELECT {{week_of_epoch}} AS week, count(*) AS n, avg(rating) AS mean_rating
FROM ({{valid_ratings}})
GROUP BY week
