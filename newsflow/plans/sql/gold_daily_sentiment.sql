WITH silver AS ${silver_rows}
FROM ${daily_sentiment}
ORDER BY publish_date NULLS FIRST, topic
