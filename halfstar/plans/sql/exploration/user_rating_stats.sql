SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ({{valid_ratings}})
GROUP BY user_id
