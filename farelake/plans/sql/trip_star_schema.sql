-- Without the keys of trips and codes, whose values are open.
SELECT strftime(pickup_datetime, '%Y%m%d')::int AS pickup_date_key,
       strftime(dropoff_datetime, '%Y%m%d')::int AS dropoff_date_key,
       pickup_location_id::bigint AS pickup_zone_key, dropoff_location_id::bigint AS dropoff_zone_key,
       unnest(trip_key), rate_code_id, payment_type, store_and_forward_flag,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM silver
