WITH refunds AS (
    SELECT pickup_year, pickup_month,
           struct_update(trip_key, fare_amount := -fare_amount, total_amount := -total_amount) AS trip_key
    FROM bronze WHERE total_amount < 0
),
entries AS (
    SELECT pickup_year, pickup_month, total_amount, 'kept' AS kind FROM trips ANTI JOIN refunds USING (trip_key)
    UNION ALL SELECT pickup_year, pickup_month, total_amount, 'cancelled' FROM trips SEMI JOIN refunds USING (trip_key)
    UNION ALL SELECT pickup_year, pickup_month, 0, 'matched' FROM refunds SEMI JOIN trips USING (trip_key)
    UNION ALL SELECT pickup_year, pickup_month, 0, 'unmatched' FROM refunds ANTI JOIN trips USING (trip_key)
)
SELECT pickup_year, pickup_month, sum(total_amount) AS gross_revenue,
       sum(if(kind = 'kept', total_amount, 0)) AS net_revenue, count(*) FILTER (kind = 'cancelled') AS cancelled_trips,
       count(*) FILTER (kind LIKE '%matched') AS refund_rows,
       count(*) FILTER (kind = 'unmatched') AS unmatched_refund_rows
FROM entries GROUP BY ALL
