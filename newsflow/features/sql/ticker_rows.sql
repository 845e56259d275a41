-- Each silver row once per ticker that it mentions.
SELECT *, unnest(mentioned_tickers) AS ticker FROM ${silver_rows}
