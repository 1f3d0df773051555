WITH {{newcomer_audience}}
{{similar_users}}
