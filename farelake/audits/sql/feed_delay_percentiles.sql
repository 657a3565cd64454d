WITH first_messages AS (
    SELECT vendor_id, trip_key, min(epoch(date_trunc('second', received_at))::bigint - dropoff_second) AS delay
    FROM messages WHERE in_period AND is_clean GROUP BY ALL
),
vendors AS (SELECT vendor_id, count(*) AS trips, list(delay ORDER BY delay) AS delays FROM first_messages GROUP BY ALL)
SELECT vendor_id, trips, delays[(trips * 50 + 99) // 100] AS p50_seconds,
       delays[(trips * 90 + 99) // 100] AS p90_seconds, delays[(trips * 99 + 99) // 100] AS p99_seconds,
       delays[trips] AS max_seconds
FROM vendors
