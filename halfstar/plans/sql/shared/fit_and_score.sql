-- As sequential_fit, and scores the given held_out rows in every run.
{{sequential_fit}},
scored AS (
  SELECT h.*, mu, movie_effect, user_effect, genres_effect, period_effect, week_effect,
         movie_effect IS NOT NULL AND user_effect IS NOT NULL AS is_warm,
         mu + movie_effect + user_effect AS two_effect_prediction,
         mu + movie_effect + user_effect + genres_effect + period_effect + week_effect AS prediction
  FROM (SELECT * FROM held_out, runs) AS h
  LEFT JOIN (SELECT run, min(mu) AS mu FROM fitted GROUP BY ALL) AS a ON a.run = h.run
  LEFT JOIN (SELECT run, movie_id, min(movie_effect) AS movie_effect FROM fitted GROUP BY ALL) AS m
    ON m.run = h.run AND m.movie_id = h.movie_id
  LEFT JOIN (SELECT run, user_id, min(user_effect) AS user_effect FROM fitted GROUP BY ALL) AS u
    ON u.run = h.run AND u.user_id = h.user_id
  LEFT JOIN (SELECT run, genres, min(genres_effect) AS genres_effect FROM fitted GROUP BY ALL) AS g
    ON g.run = h.run AND g.genres IS NOT DISTINCT FROM h.genres
  LEFT JOIN (
    SELECT run, rating_period, min(period_effect) AS period_effect FROM fitted GROUP BY ALL
  ) AS p ON p.run = h.run AND p.rating_period IS NOT DISTINCT FROM h.rating_period
  LEFT JOIN (SELECT run, week, min(week_effect) AS week_effect FROM fitted GROUP BY ALL) AS w
    ON w.run = h.run AND w.week IS NOT DISTINCT FROM h.week
)
