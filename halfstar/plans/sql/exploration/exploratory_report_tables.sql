WITH plotted(chart, value) AS (
  SELECT 'A', mean_rating FROM ({{popular_genre_means}})
  UNION ALL SELECT if(axis = 'user', 'B', 'C'), n_ids FROM ({{activity_histogram}})
  UNION ALL SELECT 'D', n FROM ({{rating_distribution}})
  UNION ALL SELECT 'E', mean_rating FROM ({{mean_by_week}})
  UNION ALL SELECT 'F', mean_rating FROM ({{mean_by_period}})
  UNION ALL SELECT 'G', mean_rating FROM ({{movie_rating_stats}})
  UNION ALL SELECT 'H', mean_rating FROM ({{user_rating_stats}})
)
SELECT chart, count(value) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value
FROM unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G', 'H']) AS charts(chart)
LEFT JOIN plotted USING (chart)
GROUP BY chart
