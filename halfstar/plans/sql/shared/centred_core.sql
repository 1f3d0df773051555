SELECT *, value - avg(value) OVER (PARTITION BY user_id) AS z FROM ({{dense_core}})
