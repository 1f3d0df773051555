-- The ten best and worst rows of the given effects.
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY direction * effect, movie_id)
                  AS INTEGER) AS rank,
       movie_id, title, n, effect, CAST(sign(effect) AS INTEGER) AS effect_sign
FROM effects, (VALUES ('best', -1), ('worst', 1)) AS sides(side, direction)
QUALIFY rank <= 10
