-- The articles on which one tone got strictly the most votes.
SELECT row_id, tone AS analyst_tone
FROM analyst_labels
WHERE tone IN ('positive', 'negative', 'neutral')
GROUP BY row_id, tone
QUALIFY count(*) OVER (PARTITION BY row_id ORDER BY count(*) DESC) = 1
