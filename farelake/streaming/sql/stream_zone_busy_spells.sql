WITH starts AS (
    SELECT pickup_location_id, pickup_datetime AS first_pickup FROM on_time_trips
    QUALIFY coalesce(pickup_datetime - INTERVAL 15 MINUTE
                     > lag(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime), true)
)
SELECT starts.pickup_location_id, first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS trips,
       sum(total_amount) AS revenue
FROM on_time_trips
ASOF JOIN starts ON starts.pickup_location_id = on_time_trips.pickup_location_id AND pickup_datetime >= first_pickup
GROUP BY ALL
