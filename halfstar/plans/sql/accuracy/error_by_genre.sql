SELECT genres, count(*) AS n, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae
FROM ({{scored_holdout}})
WHERE prediction IS NOT NULL
GROUP BY genres
