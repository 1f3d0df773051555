CASE WHEN epoch_s BETWEEN -9999999999 AND 9999999999
     THEN DATE '1970-01-04' + 7 * CAST(floor((epoch_s + 43200) / 604800) AS INTEGER) END
