-- For a feed that is read in one batch, in which each trip's latest message is the one stored.
SELECT unnest(trip_key), pickup_date, trip_duration_minutes,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       goal.borough AS dropoff_borough, goal.zone AS dropoff_zone, message_id, payment_type, tip_amount
FROM feed_trips
LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
LEFT JOIN zone_lookup AS goal ON goal.locationid = dropoff_location_id
