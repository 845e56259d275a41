SELECT row_id, publish_timestamp, publish_date, publish_hour, publish_day_of_week, is_market_hours
FROM ${silver_rows}
