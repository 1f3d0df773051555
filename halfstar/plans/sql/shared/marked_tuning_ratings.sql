SELECT *,
       user_id NOT IN (SELECT user_id FROM ({{valid_ratings}})) AS new_user,
       movie_id NOT IN (SELECT movie_id FROM ({{valid_ratings}})) AS new_movie
FROM tuning_ratings
WHERE rating BETWEEN 0 AND 5
