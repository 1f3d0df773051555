WITH counted AS ({{valid_ratings}}),
liked AS (
  SELECT DISTINCT user_id, movie_id
  FROM holdout_ratings ANTI JOIN counted USING (user_id, movie_id)
  WHERE rating > 3.5 AND rating <= 5 AND user_id IN (SELECT user_id FROM counted)
),
lists AS (
  SELECT 'additive' AS method, user_id, movie_id, rank FROM ({{recommend_above_threshold}})
  UNION ALL SELECT 'popular', user_id, movie_id, rank FROM ({{popular_recommendations}})
),
methods(method) AS (VALUES ('additive'), ('popular')),
per_user AS (
  SELECT method, user_id, count(rank) AS hits, count(*) AS n_liked
  FROM (SELECT * FROM methods, liked) LEFT JOIN lists USING (method, user_id, movie_id)
  GROUP BY ALL
)
SELECT m.method, count(user_id) AS n_users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
       n_hits / nullif(10 * n_users, 0) AS precision_at_10, avg(hits / n_liked) AS recall_at_10,
       (SELECT count(DISTINCT movie_id) FROM lists
        WHERE lists.method = m.method AND user_id IN (SELECT user_id FROM liked)) AS n_movies
FROM methods AS m LEFT JOIN per_user USING (method)
GROUP BY m.method
