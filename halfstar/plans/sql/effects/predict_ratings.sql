SELECT user_id, movie_id, rating, epoch_s,
       movie_effect, user_effect, genres_effect, period_effect, week_effect, prediction
FROM ({{scored_holdout}})
