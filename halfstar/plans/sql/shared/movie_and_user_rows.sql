SELECT 'mean' AS factor, CAST(NULL AS BIGINT) AS id, count(*) AS n, min(mu) AS effect
FROM with_user GROUP BY run
UNION ALL SELECT 'movie', movie_id, count(*), min(movie_effect) FROM with_user GROUP BY movie_id
UNION ALL SELECT 'user', user_id, count(*), min(user_effect) FROM with_user GROUP BY user_id
