WITH night AS (
    SELECT pickup_location_id, dropoff_location_id, quantile_disc(seconds, 0.5) AS baseline
    FROM trips WHERE hour(pickup_datetime) < 6 GROUP BY ALL
)
SELECT pickup_borough, isodow(pickup_date) > 5 AS is_weekend, hour(pickup_datetime)::int AS pickup_hour,
       count(*) AS trips, quantile_disc(seconds / baseline, 0.5) AS congestion_index,
       quantile_disc(trip_distance * 3600 / seconds, 0.5) AS median_mph
FROM silver JOIN night USING (pickup_location_id, dropoff_location_id)
GROUP BY ALL
