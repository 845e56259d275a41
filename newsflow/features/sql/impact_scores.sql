SELECT row_id, sentiment_polarity, commodity_count, ticker_count, impact_score FROM ${silver_rows}
