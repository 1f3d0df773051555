WITH failures(check_name, n_failed) AS (
  SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
  UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings WHERE rating NOT BETWEEN 0 AND 5
  UNION ALL SELECT 'rating_off_step', count(*) FROM ({{valid_ratings}})
            WHERE 2 * rating <> floor(2 * rating)
  UNION ALL SELECT 'unknown_time', count(*) FROM ratings WHERE {{week_of_epoch}} IS NULL
  UNION ALL SELECT 'movie_not_listed', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - count(*)
            FROM (SELECT DISTINCT * FROM ratings)
  UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM ratings) - count(*)
            FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
)
SELECT *, (SELECT count(*) FROM ratings) AS n_rows FROM failures
