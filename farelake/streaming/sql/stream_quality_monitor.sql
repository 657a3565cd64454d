SELECT date_trunc('hour', received_at) AS hour_start, vendor_id, count(*) AS messages,
       count(*) FILTER (NOT (in_period AND is_clean)) AS invalid_messages,
       count(*) FILTER (delay > 3600) AS late_messages, max(delay) AS max_delay_seconds,
       invalid_messages * 10 > count(*) AS alert
FROM (SELECT *, epoch(date_trunc('second', received_at))::bigint - dropoff_second AS delay FROM messages)
GROUP BY hour_start, vendor_id
