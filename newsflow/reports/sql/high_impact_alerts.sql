SELECT row_id, title, url, topic, sentiment_label, impact_score,
       mentioned_commodities, mentioned_tickers, publish_timestamp, is_market_hours
FROM ${silver_rows}
WHERE round(impact_score, 6) >= 2.5
