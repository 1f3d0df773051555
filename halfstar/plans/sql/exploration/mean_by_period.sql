SELECT rating_period, count(*) AS n, avg(rating) AS mean_rating
FROM ({{training_input}})
GROUP BY rating_period
