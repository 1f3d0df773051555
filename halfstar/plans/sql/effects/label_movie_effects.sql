SELECT movie_id, title, count(*) AS n, round(sum(deviation) / n, 9) + 0.0 AS raw_effect,
       round(sum(deviation) / (n + 4.8), 9) + 0.0 AS reg_effect
FROM (SELECT *, rating - avg(rating) OVER () AS deviation FROM ({{training_input}}))
GROUP BY movie_id, title
