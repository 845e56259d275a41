-- Each response with its outcome and the elements of its article array.
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN json_type(document, '$.articles') IS DISTINCT FROM 'ARRAY' THEN 'without_articles'
            ELSE 'usable' END AS outcome,
       if(outcome = 'usable', json_extract(document, '$.articles[*]'), []) AS elements
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_responses)
