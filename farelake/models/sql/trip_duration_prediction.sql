-- Without the prediction.
SELECT unnest(trip_key), trip_duration_minutes AS actual_minutes FROM trips WHERE pickup_year = 2025
