"""Graph analysis of news: URLs that cover the same story, and co-mentioned tickers."""
