-- Without the lineage columns and the processing time.
SELECT unnest(trip_key), unnest(details), pickup_date, dropoff_datetime::date AS dropoff_date,
       pickup_year, pickup_month, day(pickup_datetime)::int AS pickup_day, trip_duration_minutes,
       pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM silver
