SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, sum(rating - mu) / (n + 4.8) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM ({{counted_events}}))
GROUP BY movie_id
