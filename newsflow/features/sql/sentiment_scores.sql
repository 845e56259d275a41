SELECT row_id, matched_tokens, sentiment_polarity, sentiment_subjectivity, sentiment_label
FROM ${silver_rows}
