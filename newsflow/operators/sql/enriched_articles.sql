-- The rows of `articles`, which the including statement defines, with their enrichment.
WITH texts AS (
    SELECT *,
           concat(title, ' ', description, ' ', content) AS text,
           concat(title, ' ', content) AS mention_text,
           list_transform([title, description, content], lambda field: trim(regexp_replace(
               regexp_replace(coalesce(field, ''), '<[^\n]*?>', '', 'g'),
               '[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS cleaned,
           regexp_extract(
               published_at,
               '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)? *$',
               ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS written
    FROM articles
),
tokenized AS (FROM ${tokenized_texts}),
scores AS (
    SELECT row_id,
           count(*) AS matched_tokens,
           sum(polarity_milli)::DOUBLE / (1000 * count(*)) AS polarity,
           sum(subjectivity_milli)::DOUBLE / (1000 * count(*)) AS subjectivity
    FROM (SELECT row_id, unnest(tokens) AS word FROM tokenized)
    JOIN sentiment_lexicon USING (word)
    GROUP BY row_id
),
features AS (
    SELECT tokenized.* EXCLUDE (text, mention_text, cleaned, written),
           cleaned[1] AS clean_title,
           cleaned[2] AS clean_description,
           cleaned[3] AS clean_content,
           coalesce(matched_tokens, 0)::INTEGER AS matched_tokens,
           coalesce(polarity, 0)::FLOAT AS sentiment_polarity,
           coalesce(subjectivity, 0)::FLOAT AS sentiment_subjectivity,
           CASE WHEN polarity > 0.1 THEN 'positive'
                WHEN polarity < -0.1 THEN 'negative'
                ELSE 'neutral' END AS sentiment_label,
           list_filter(
               ['gold', 'silver', 'copper', 'oil', 'crude', 'natural gas',
                'wheat', 'corn', 'soybeans', 'coffee', 'sugar', 'cotton'],
               lambda keyword: contains(lower(mention_text), keyword)) AS mentioned_commodities,
           list_sort(list_distinct(list_filter(
               regexp_extract_all(mention_text, '[\p{L}\p{N}_]+'),
               lambda word: regexp_full_match(word, '[A-Z]{2,5}')
                   AND word NOT IN ('THE', 'AND', 'FOR', 'ARE', 'BUT', 'NOT', 'YOU', 'ALL')
           ))) AS mentioned_tickers,
           try_cast(if(written.day >= '0001', written.day, NULL) AS DATE) AS publish_date,
           publish_date
               + try_cast(coalesce(nullif(written.clock, ''), '00:00:00')
                          || coalesce(written.fraction, '') AS TIME)
               - to_hours(coalesce(try_cast(written.sign || written.hours AS INTEGER), 0))
               - to_minutes(coalesce(try_cast(written.sign || written.minutes AS INTEGER), 0))
               AS utc_time
    FROM tokenized
    LEFT JOIN scores USING (row_id)
)
SELECT * EXCLUDE (utc_time),
       len(mentioned_commodities)::INTEGER AS commodity_count,
       len(mentioned_tickers)::INTEGER AS ticker_count,
       0.7::DOUBLE + 2 * abs(sentiment_polarity::DOUBLE) + 0.3::DOUBLE * commodity_count
           + 0.1::DOUBLE * ticker_count AS impact_score,
       utc_time AT TIME ZONE 'UTC' AS publish_timestamp,
       hour(utc_time)::INTEGER AS publish_hour,
       (dayofweek(utc_time) + 1)::INTEGER AS publish_day_of_week,
       coalesce(hour(utc_time) BETWEEN 9 AND 16, false) AS is_market_hours
FROM features
