SELECT r.movie_id, m.title,
       CASE WHEN m.movie_id IS NULL THEN 'not_listed'
            WHEN m.title IS NULL THEN 'null_title' ELSE 'no_year' END AS reason,
       count(*) AS n_ratings
FROM ratings AS r LEFT JOIN movies AS m ON r.movie_id = m.movie_id
WHERE {{year_of_title}} IS NULL
GROUP BY ALL
