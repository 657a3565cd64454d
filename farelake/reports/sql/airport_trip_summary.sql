SELECT pickup_year, pickup_month, airport_location_id, direction, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_minutes) AS avg_minutes, count(*) FILTER (airport_fee > 0) AS fee_trips,
       coalesce(sum(airport_fee) FILTER (airport_fee > 0), 0) AS fee_revenue,
       count(*) - count(airport_fee) AS fee_unknown_trips
FROM (SELECT *, 'FROM' AS direction, pickup_location_id AS airport_location_id FROM trips
      UNION ALL SELECT *, 'TO', dropoff_location_id FROM trips)
WHERE airport_location_id IN (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airfield')
GROUP BY ALL
