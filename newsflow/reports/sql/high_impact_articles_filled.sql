SELECT (row_number() OVER (ORDER BY round(impact_score, 6) DESC, row_id))::INTEGER AS impact_rank,
       row_id, title, url, topic, sentiment_label, sentiment_polarity, impact_score,
       mentioned_commodities, mentioned_tickers, publish_date, publish_timestamp
FROM (FROM ${silver_rows}
      QUALIFY row_number() OVER (PARTITION BY title, publish_date
                                 ORDER BY round(impact_score, 6) DESC, row_id) = 1)
QUALIFY impact_rank <= 100
