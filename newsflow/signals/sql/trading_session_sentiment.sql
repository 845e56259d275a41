WITH assigned AS (
    SELECT session_id, topic, venue, trade_date, sentiment_polarity,
           publish_timestamp < opens_at AS pre_open
    FROM ${silver_rows}
    JOIN market_sessions
        ON closes_at > publish_timestamp AND closes_at <= publish_timestamp + INTERVAL 168 HOURS
    QUALIFY row_number() OVER (PARTITION BY row_id, venue ORDER BY closes_at, session_id) = 1
)
SELECT session_id, topic, venue, trade_date,
       count(*) FILTER (pre_open) AS pre_open_count,
       count(*) FILTER (NOT pre_open) AS in_session_count,
       avg(sentiment_polarity) FILTER (pre_open) AS pre_open_sentiment,
       avg(sentiment_polarity) FILTER (NOT pre_open) AS in_session_sentiment
FROM assigned
GROUP BY ALL
