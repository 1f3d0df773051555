WITH runs AS ({{standard_run}}), training AS ({{training_input}}),
{{sequential_fit}}
{{movie_and_user_rows}}
