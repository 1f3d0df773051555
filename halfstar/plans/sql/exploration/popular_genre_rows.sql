SELECT user_id, movie_id, rating, epoch_s, genres, n AS genre_count
FROM ({{training_input}}) JOIN ({{popular_genre_means}}) USING (genres)
