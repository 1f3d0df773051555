SELECT line_no, line, reason FROM ({{checked_rating_lines}}) WHERE reason IS NOT NULL
