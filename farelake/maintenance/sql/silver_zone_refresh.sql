WITH newest AS (SELECT * FROM release_zones WHERE released_on = (SELECT max(released_on) FROM releases)),
compared AS (
    SELECT pickup_year, pickup_month, origin.zone AS new_pickup_zone,
           (pickup_borough, pickup_zone, pickup_service_zone)
               IS DISTINCT FROM (origin.borough, origin.zone, origin.service_zone) AS at_pickup,
           (dropoff_borough, dropoff_zone, dropoff_service_zone)
               IS DISTINCT FROM (goal.borough, goal.zone, goal.service_zone) AS at_dropoff
    FROM silver
    LEFT JOIN newest AS origin ON origin.location_id = pickup_location_id
    LEFT JOIN newest AS goal ON goal.location_id = dropoff_location_id
)
SELECT pickup_year, pickup_month, count(*) AS silver_rows,
       count(*) FILTER (at_pickup) AS pickup_changed, count(*) FILTER (at_dropoff) AS dropoff_changed,
       count(*) FILTER (at_pickup OR at_dropoff) AS changed_rows, count(*) - count(new_pickup_zone) AS unnamed_pickups
FROM compared GROUP BY ALL
