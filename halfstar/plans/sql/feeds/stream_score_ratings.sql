SELECT event_id, user_id, movie_id, rating, prediction, n_unseen FROM ({{scored_events}})
