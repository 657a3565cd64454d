WITH pieces AS (
    SELECT *, least(dropoff_second, hour + 3600) - greatest(pickup_second, hour) AS covered
    FROM (SELECT *, unnest(range(pickup_second // 3600 * 3600, dropoff_second, 3600)) AS hour FROM trips)
)
SELECT vendor_id, make_timestamp(hour * 1000000) AS hour_start, count(*) AS active_trips,
       sum(covered)::bigint AS occupied_seconds, sum(total_amount * covered / seconds) AS earned_revenue
FROM pieces GROUP BY ALL
