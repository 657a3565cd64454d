-- Without the predicted and filled codes.
SELECT unnest(trip_key), rate_code_id FROM trips WHERE rate_code_id IS NULL OR pickup_year = 2025
