SELECT
    date_trunc('hour', changed_at) AS hour_start,
    status,
    count(DISTINCT update_id) FILTER (received_at <= changed_at + INTERVAL 24 HOUR) AS on_time_count,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count
FROM order_updates
GROUP BY ALL
