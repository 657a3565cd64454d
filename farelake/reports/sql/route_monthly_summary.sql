SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_year, pickup_month, pickup_location_id) AS origin_share
FROM (
    SELECT pickup_year, pickup_month, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone,
           count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
           avg(trip_duration_minutes) AS avg_minutes
    FROM silver GROUP BY ALL
)
