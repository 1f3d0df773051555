WITH cells AS ({{cells}}),
users AS (SELECT user_id, count(*) AS n FROM cells GROUP BY ALL),
titles AS (
  SELECT movie_id, count(*) AS n_users, rank() OVER (ORDER BY count(*) DESC) AS place
  FROM cells GROUP BY movie_id
)
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, movie_id) AS INTEGER)
       AS rank,
       n_users
FROM (SELECT * FROM users JOIN titles ON place <= n + 10)
ANTI JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10
