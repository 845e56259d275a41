SELECT nullif(regexp_replace(regexp_extract(lower(url), '^https?://([^/:?#]*)', 1), '^www\.', ''), '')
           AS outlet,
       count(*) AS article_count,
       count(DISTINCT url) AS url_count,
       count(DISTINCT nullif(author, '')) AS author_count,
       avg(sentiment_polarity) AS avg_sentiment,
       avg(sentiment_subjectivity) AS avg_subjectivity,
       avg(consensus) AS expected_sentiment
FROM (SELECT *, avg(sentiment_polarity) OVER (PARTITION BY topic, publish_date) AS consensus
      FROM ${silver_rows})
GROUP BY ALL
