WITH counted AS ({{valid_ratings}}),
names AS (
  SELECT movie_id, name, count(*) OVER (PARTITION BY movie_id) AS n_names
  FROM (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS name FROM movies)
  WHERE name <> ''
),
profiles AS (
  SELECT user_id, name, count(DISTINCT movie_id) AS n, sum(n * n) OVER (PARTITION BY user_id) AS square
  FROM counted JOIN names USING (movie_id) WHERE rating > 3.5 GROUP BY user_id, name
),
scored AS (
  SELECT user_id, movie_id, round(sum(n) / sqrt(square * n_names), 9) AS similarity
  FROM profiles JOIN names USING (name) GROUP BY user_id, movie_id, square, n_names
)
SELECT user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, movie_id) AS INTEGER)
       AS rank,
       similarity
FROM scored ANTI JOIN counted USING (user_id, movie_id)
WHERE similarity > 0
QUALIFY rank <= 10
