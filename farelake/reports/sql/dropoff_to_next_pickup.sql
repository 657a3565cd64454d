WITH waits AS (
    SELECT dropoff_location_id, hour(dropoff_datetime)::int AS dropoff_hour, next_second - dropoff_second AS wait
    FROM trips
    ASOF LEFT JOIN (SELECT DISTINCT pickup_location_id AS place, pickup_second AS next_second FROM trips)
    ON place = dropoff_location_id AND dropoff_second <= next_second
)
SELECT dropoff_location_id, dropoff_hour, count(*) AS dropoffs, count(wait) AS followed_dropoffs,
       count(*) FILTER (wait <= 600) AS quick_dropoffs, avg(wait) AS avg_wait_seconds
FROM waits GROUP BY ALL
