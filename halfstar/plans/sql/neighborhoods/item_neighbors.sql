WITH trained AS ({{centred_core}})
{{similar_movies}}
