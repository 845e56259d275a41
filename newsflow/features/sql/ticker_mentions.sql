SELECT row_id, mentioned_tickers, ticker_count FROM ${silver_rows}
