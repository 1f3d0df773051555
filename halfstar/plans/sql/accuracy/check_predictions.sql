SELECT count(*) AS n, n - count(prediction) AS n_missing,
       n - count(movie_effect) AS n_unseen_movie, n - count(user_effect) AS n_unseen_user,
       n - count(genres_effect) AS n_unseen_genres, n - count(period_effect) AS n_unseen_period,
       n - count(week_effect) AS n_unseen_week,
       CASE WHEN n_missing = 0 THEN sqrt(avg((prediction - rating) ** 2)) END AS rmse,
       sqrt(avg((prediction - rating) ** 2)) AS rmse_scored
FROM ({{scored_holdout}})
