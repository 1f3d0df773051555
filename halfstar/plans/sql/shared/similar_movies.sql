SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbor_id)
               AS INTEGER) AS rank
FROM ({{movie_pairs}})
QUALIFY rank <= 700
