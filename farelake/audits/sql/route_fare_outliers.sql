WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM trips GROUP BY ALL HAVING count(*) >= 8
),
compared AS (
    SELECT *, fare_amount::decimal(30, 6) AS fare, lower_quartile::decimal(30, 6) AS low,
           upper_quartile::decimal(30, 6) AS high
    FROM trips JOIN routes USING (pickup_location_id, dropoff_location_id)
)
SELECT unnest(trip_key), route_trips, lower_quartile, upper_quartile, if(fare > high, 'HIGH', 'LOW') AS side
FROM compared WHERE fare NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
