SELECT a.movie_id, b.movie_id AS neighbor_id, {{cosine_of_a_and_b}} AS similarity,
       count(*) AS n_shared
FROM trained AS a JOIN trained AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING sum(a.z * a.z) >= 1e-12 AND sum(b.z * b.z) >= 1e-12
