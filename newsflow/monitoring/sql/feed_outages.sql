WITH requests AS (
    SELECT *, bool_or(outcome = 'usable')
                  OVER (PARTITION BY source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC'))
                  AS in_good_hour
    FROM ${parsed_responses}
),
lost AS (
    SELECT *, (SELECT min(later.fetched_at)
               FROM requests AS later
               WHERE later.source = requests.source
                 AND later.outcome = 'usable'
                 AND later.fetched_at > requests.fetched_at) AS recovered_at
    FROM requests
    WHERE NOT in_good_hour
)
SELECT source,
       min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at,
       recovered_at,
       count(*) AS lost_requests,
       count(*) FILTER (http_status = 429) AS rate_limited
FROM lost
GROUP BY source, recovered_at
