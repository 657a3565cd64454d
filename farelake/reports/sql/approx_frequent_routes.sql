SELECT pickup_year, pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
       (sum(count(*)) OVER (PARTITION BY pickup_year))::bigint AS year_trips
FROM trips GROUP BY pickup_year, pickup_location_id, dropoff_location_id
QUALIFY estimated_trips >= 0.002 * year_trips
