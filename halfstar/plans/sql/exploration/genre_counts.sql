SELECT genres, count(*) AS n, avg(rating) AS mean_rating
FROM ({{training_input}})
WHERE genres IS NOT NULL
GROUP BY genres
