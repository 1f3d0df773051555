SELECT DISTINCT * FROM rating_feed WHERE rating BETWEEN 0 AND 5
