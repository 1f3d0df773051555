TRY_CAST(regexp_extract(m.title, '[[:space:]]\(([0-9]{4})\)', 1) AS INTEGER)
