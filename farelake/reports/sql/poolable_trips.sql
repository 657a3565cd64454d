WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY pickup_datetime) AS id, epoch_us(pickup_datetime) AS instant,
           pickup_year, pickup_month, pickup_location_id, dropoff_location_id, trip_distance
    FROM trips
),
partners AS (
    SELECT one.id, count(*) > 1 AS poolable, count(*) FILTER (other.id > one.id) AS later
    FROM numbered AS one JOIN numbered AS other USING (pickup_location_id, dropoff_location_id)
    WHERE abs(one.instant - other.instant) <= 300000000 GROUP BY one.id
)
SELECT pickup_year, pickup_month, pickup_location_id, count(*) AS trips, count(*) FILTER (poolable) AS poolable_trips,
       sum(later)::bigint AS pairs, sum(if(poolable, trip_distance, 0)) AS poolable_miles
FROM numbered JOIN partners USING (id) GROUP BY ALL
