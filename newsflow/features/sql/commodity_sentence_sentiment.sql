WITH split AS (
    SELECT row_id,
           list_prepend(clean_title, string_split(
               regexp_replace(clean_content, '([.?!]) ', '\1' || chr(10), 'g'), chr(10))) AS parts
    FROM ${silver_rows}
),
texts AS (SELECT row_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place FROM split),
scores AS (
    SELECT row_id, place, count(*) AS matched, sum(polarity_milli) AS milli
    FROM (SELECT row_id, place, unnest(tokens) AS word FROM ${tokenized_texts})
    JOIN sentiment_lexicon USING (word)
    GROUP BY ALL
),
candidates AS (
    SELECT *, unnest(['gold', 'silver', 'copper', 'oil', 'crude', 'natural gas',
                      'wheat', 'corn', 'soybeans', 'coffee', 'sugar', 'cotton']) AS commodity
    FROM texts
)
SELECT row_id,
       commodity,
       count(*)::INTEGER AS sentence_count,
       coalesce(sum(matched), 0)::INTEGER AS matched_tokens,
       coalesce(sum(milli) / sum(matched) / 1000, 0) AS polarity
FROM candidates
LEFT JOIN scores USING (row_id, place)
WHERE contains(lower(text), commodity)
GROUP BY ALL
