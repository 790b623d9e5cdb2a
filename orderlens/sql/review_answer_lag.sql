SELECT review_score, count(*) AS reviews, count(lag_s) AS answered_reviews,
  avg(lag_s) / 86400.0 AS avg_answer_days, max(lag_s) / 86400.0 AS max_answer_days,
  avg(CASE WHEN lag_s IS NOT NULL THEN (CASE WHEN lag_s <= 86400 THEN 1.0 ELSE 0.0 END) END) AS next_day_share
FROM (
  SELECT review_score,
    date_diff('second',
      CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(c AS TIMESTAMP) END,
      CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(a AS TIMESTAMP) END) AS lag_s
  FROM (
    SELECT review_score,
      regexp_replace(review_creation_date, '^\s+|\s+$', '', 'g') AS c,
      regexp_replace(review_answer_timestamp, '^\s+|\s+$', '', 'g') AS a
    FROM (SELECT DISTINCT * FROM order_reviews)
  )
)
GROUP BY review_score ORDER BY review_score NULLS LAST
