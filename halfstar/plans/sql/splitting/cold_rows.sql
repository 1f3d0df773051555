SELECT * FROM ({{marked_tuning_ratings}}) WHERE new_user OR new_movie
