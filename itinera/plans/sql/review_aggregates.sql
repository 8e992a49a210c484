SELECT country, destination, count(*) AS review_count, avg(score) AS avg_review_score,
       avg(CASE sentiment WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 END) AS sentiment_score
FROM clean_reviews
GROUP BY ALL
