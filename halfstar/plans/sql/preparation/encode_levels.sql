WITH counted AS ({{training_input}})
SELECT 'user' AS factor, CAST(user_id AS VARCHAR) AS level,
       row_number() OVER (ORDER BY user_id) AS code, count(*) AS n
FROM counted GROUP BY user_id
UNION ALL
SELECT 'movie', CAST(movie_id AS VARCHAR), row_number() OVER (ORDER BY movie_id), count(*)
FROM counted GROUP BY movie_id
UNION ALL
SELECT 'genres', genres, row_number() OVER (ORDER BY genres), count(*)
FROM counted WHERE genres IS NOT NULL GROUP BY genres
