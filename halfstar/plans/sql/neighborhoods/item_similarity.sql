WITH trained AS ({{centred_core}})
SELECT movie_id AS movie_a, neighbor_id AS movie_b, similarity, n_shared
FROM ({{movie_pairs}})
WHERE movie_id < neighbor_id
