SELECT *,
       CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'user_id'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'movie_id'
            WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?')
                 OR NOT coalesce(TRY_CAST(fields[3] AS DOUBLE) <= 5, false) THEN 'rating'
            WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,10}') THEN 'epoch_s'
       END AS reason
FROM (
  SELECT line_no, line,
         [regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')
          FOR field IN string_split(line, '::')] AS fields
  FROM rating_lines
)
