SELECT user_id, movie_id, sum(rating) AS value,
       avg(sum(rating)) OVER (PARTITION BY user_id) AS user_mean, value - user_mean AS z
FROM newcomer_ratings
WHERE rating BETWEEN 0 AND 5 AND movie_id IN (SELECT movie_id FROM trained)
GROUP BY user_id, movie_id
