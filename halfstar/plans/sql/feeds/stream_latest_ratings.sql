SELECT user_id, movie_id, rating, epoch_s, event_id
FROM ({{counted_events}})
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id ORDER BY {{known_time}} DESC NULLS LAST, event_id DESC
) = 1
