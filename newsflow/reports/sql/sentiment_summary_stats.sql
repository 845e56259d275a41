SELECT topic,
       metric,
       count(*) AS article_count,
       avg(score) AS mean_value,
       stddev_samp(score) AS std_dev,
       min(score) AS min_value,
       quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75,
       max(score) AS max_value
FROM (SELECT topic, unnest(['polarity', 'impact']) AS metric,
             unnest([sentiment_polarity::DOUBLE, impact_score]) AS score
      FROM ${silver_rows})
GROUP BY ALL
