SELECT user_id, movie_id, avg(avg(rating)) OVER (PARTITION BY user_id) AS user_mean,
       avg(rating) - user_mean AS z
FROM ({{valid_ratings}}) GROUP BY user_id, movie_id
