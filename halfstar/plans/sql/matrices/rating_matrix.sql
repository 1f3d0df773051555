SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY movie_id) AS movie_index, sum(rating) AS value, count(*) AS n
FROM ({{valid_ratings}})
GROUP BY user_id, movie_id
