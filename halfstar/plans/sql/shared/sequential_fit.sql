-- Given runs(run, penalty) and training rows, fits the five effects in order, once per run.
-- A run that is named like a factor leaves that factor out.
with_mean AS (SELECT *, avg(rating) OVER (PARTITION BY run) AS mu FROM training, runs),
with_movie AS (
  SELECT *, if(run = 'movie', 0, sum(rating - mu) OVER level / (count(*) OVER level + penalty))
            AS movie_effect
  FROM with_mean WINDOW level AS (PARTITION BY run, movie_id)
),
with_user AS (
  SELECT *, if(run = 'user', 0, sum(rating - mu - movie_effect) OVER level
                                / (count(*) OVER level + penalty)) AS user_effect
  FROM with_movie WINDOW level AS (PARTITION BY run, user_id)
),
with_genres AS (
  SELECT *, if(run = 'genres', 0, sum(rating - mu - movie_effect - user_effect) OVER level
                                  / (count(*) OVER level + penalty)) AS genres_effect
  FROM with_user WINDOW level AS (PARTITION BY run, genres)
),
with_period AS (
  SELECT *, if(run = 'period', 0,
               sum(rating - mu - movie_effect - user_effect - genres_effect) OVER level
               / (count(*) OVER level + penalty)) AS period_effect
  FROM with_genres WINDOW level AS (PARTITION BY run, rating_period)
),
fitted AS (
  SELECT *, if(run = 'week', 0,
               sum(rating - mu - movie_effect - user_effect - genres_effect - period_effect)
               OVER level / (count(*) OVER level + penalty)) AS week_effect
  FROM with_period WINDOW level AS (PARTITION BY run, week)
)
