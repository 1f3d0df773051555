WITH runs AS ({{standard_run}}), training AS ({{training_input}}),
{{sequential_fit}},
users AS (SELECT user_id, count(*) AS n, min(user_effect) AS effect FROM fitted GROUP BY ALL),
titles AS (
  SELECT movie_id, min(mu + movie_effect + genres_effect + period_effect) AS score
  FROM fitted GROUP BY ALL
),
-- A movie that more than n + 10 others clearly beat cannot be on the list of a user with n ratings.
beaten AS (
  SELECT *, count(*) OVER (ORDER BY score RANGE BETWEEN 1e-8 FOLLOWING AND UNBOUNDED FOLLOWING)
            AS better
  FROM titles
)
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER)
       AS rank,
       prediction
FROM (SELECT *, round(score + effect, 9) AS prediction FROM users JOIN beaten ON better < n + 10)
ANTI JOIN training USING (user_id, movie_id)
WHERE prediction > 3.5
QUALIFY rank <= 10
