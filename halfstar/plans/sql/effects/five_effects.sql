WITH runs AS ({{standard_run}}), training AS ({{training_input}}),
{{sequential_fit}}
SELECT factor, CAST(id AS VARCHAR) AS level, n, effect FROM ({{movie_and_user_rows}})
UNION ALL SELECT 'genres', genres, count(*), min(genres_effect) FROM fitted GROUP BY genres
UNION ALL SELECT 'period', CAST(rating_period AS VARCHAR), count(*), min(period_effect)
          FROM fitted GROUP BY rating_period
UNION ALL SELECT 'week', CAST(week AS VARCHAR), count(*), min(week_effect) FROM fitted GROUP BY week
