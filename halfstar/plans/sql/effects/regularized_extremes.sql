WITH effects AS (SELECT *, reg_effect AS effect FROM ({{label_movie_effects}}))
{{best_and_worst}}
