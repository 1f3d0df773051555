SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (NOT is_warm) AS n_cold, avg(rating) AS mean_rating,
       avg(prediction) AS mean_prediction, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM ({{scored_events}})
GROUP BY day
