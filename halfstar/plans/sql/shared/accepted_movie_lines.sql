SELECT TRY_CAST(regexp_extract(pieces[1], '[0-9]+') AS BIGINT) AS movie_id,
       coalesce(pieces[2], '') AS title,
       coalesce(array_to_string(pieces[3:], '::'), '') AS genres,
       line_no
FROM (SELECT line_no, string_split(line, '::') AS pieces FROM movie_lines)
WHERE regexp_full_match(pieces[1], '[[:space:]]*[0-9]{1,18}[[:space:]]*')
