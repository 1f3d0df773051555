SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({{valid_ratings}})
GROUP BY rating
