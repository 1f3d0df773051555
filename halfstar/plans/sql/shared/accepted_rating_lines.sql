SELECT TRY_CAST(fields[1] AS BIGINT) AS user_id, TRY_CAST(fields[2] AS BIGINT) AS movie_id,
       TRY_CAST(fields[3] AS DOUBLE) AS rating, TRY_CAST(fields[4] AS BIGINT) AS epoch_s
FROM ({{checked_rating_lines}})
WHERE reason IS NULL
