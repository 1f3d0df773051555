SELECT count(*) FILTER (liked AND predicted) AS true_pos,
       count(*) FILTER (NOT liked AND predicted) AS false_pos,
       count(*) FILTER (liked AND NOT predicted) AS false_neg,
       count(*) FILTER (NOT liked AND NOT predicted) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS like_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS like_recall,
       (true_pos + true_neg) / nullif(count(*), 0) AS accuracy
FROM (
  SELECT rating > 3.5 AS liked, round(prediction, 9) > 3.5 AS predicted
  FROM ({{scored_holdout}}) WHERE prediction IS NOT NULL
)
