SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ({{valid_ratings}})
GROUP BY movie_id
