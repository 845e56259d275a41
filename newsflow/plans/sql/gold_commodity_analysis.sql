WITH silver AS ${silver_rows}
FROM ${commodity_analysis}
ORDER BY mention_count DESC
