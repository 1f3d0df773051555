SELECT user_id, movie_id, rating, epoch_s
FROM ({{marked_tuning_ratings}})
WHERE NOT new_user AND NOT new_movie
