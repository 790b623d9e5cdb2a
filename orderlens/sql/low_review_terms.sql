SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
  avg(low::INT) AS low_review_rate, avg(low::INT) / nullif(any_value(usual), 0) AS lift
FROM (
  SELECT review_score <= 2 AS low, avg((review_score <= 2)::INT) OVER () AS usual,
    unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'))) AS term
  FROM (SELECT DISTINCT * FROM order_reviews)
  WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
) GROUP BY term
