-- Without the probability.
SELECT unnest(trip_key), 5 * tip_amount::decimal(30, 6) >= fare_amount::decimal(30, 6) AS generous
FROM trips WHERE pickup_year = 2025 AND payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
