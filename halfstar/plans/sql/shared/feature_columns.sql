-- The features of a rating that is joined to its catalogue row m.
regexp_replace(m.title, '[[:space:]]\([0-9]{4}\)', '') AS title,
m.genres,
{{year_of_title}} AS release_year,
2009 - {{year_of_title}} AS rating_period,
{{week_of_epoch}} AS week
