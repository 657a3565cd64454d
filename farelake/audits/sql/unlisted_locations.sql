SELECT trip_end, location_id, count(*) AS trips, sum(total_amount) AS revenue,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM (SELECT *, 'PICKUP' AS trip_end, pickup_location_id AS location_id FROM trips
      UNION ALL SELECT *, 'DROPOFF', dropoff_location_id FROM trips)
WHERE location_id NOT IN (SELECT locationid FROM zone_lookup)
GROUP BY ALL
