SELECT * FROM ratings WHERE rating BETWEEN 0 AND 5
