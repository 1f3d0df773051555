SELECT user_id, movie_id, sum(rating) AS value
FROM holdout_ratings
WHERE rating BETWEEN 0 AND 5
  AND user_id IN (SELECT user_id FROM active) AND movie_id IN (SELECT movie_id FROM trained)
GROUP BY ALL
