SELECT a.user_id, b.user_id AS neighbor_id, {{cosine_of_a_and_b}} AS similarity,
       count(*) AS n_shared,
       CAST(row_number() OVER (PARTITION BY a.user_id ORDER BY similarity DESC, b.user_id)
            AS INTEGER) AS rank
FROM active AS a JOIN trained AS b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id
HAVING sum(a.z * a.z) >= 1e-12 AND sum(b.z * b.z) >= 1e-12
QUALIFY rank <= 80
