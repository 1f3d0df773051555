SELECT *, 'ratings' AS source, 'train' AS split FROM ({{valid_ratings}})
UNION ALL
SELECT user_id, movie_id, rating, epoch_s, 'tuning_ratings',
       if(new_user OR new_movie, 'train', 'test')
FROM ({{marked_tuning_ratings}})
