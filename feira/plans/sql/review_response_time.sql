, times AS (
  SELECT strftime(review_creation_date, '%Y-%m') AS month,
         date_diff('second', review_creation_date, review_answer_timestamp) / 86400.0 AS days FROM s_reviews
)
SELECT month, count(*) AS review_count, avg(days) AS mean_days, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days
FROM times GROUP BY 1
