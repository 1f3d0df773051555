SELECT *, CAST(row_number() OVER (ORDER BY round(mean_rating, 9), genres) AS INTEGER) AS rank
FROM ({{genre_counts}})
WHERE n >= 50000 OR 200 * n >= (SELECT count(*) FROM ({{valid_ratings}}))
