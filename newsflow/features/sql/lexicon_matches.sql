-- Every occurrence of a lexicon word in an article, with the token before it.
SELECT row_id, topic, publish_date, word, previous_word, polarity_milli
FROM (SELECT row_id, topic, publish_date, unnest(tokens) AS word,
             unnest(list_prepend('', tokens)) AS previous_word
      FROM ${silver_rows})
JOIN sentiment_lexicon USING (word)
