CASE WHEN epoch_s BETWEEN -9999999999 AND 9999999999 THEN epoch_s END
