SELECT user_id, movie_id, rating, epoch_s,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM ({{valid_ratings}} UNION ALL BY NAME {{counted_events}})
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id
  ORDER BY {{known_time}} DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC,
           epoch_s DESC NULLS LAST
) = 1
