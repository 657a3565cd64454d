-- Without the descriptions.
SELECT year, month, rule_name, if(failed_count = 0, 'PASS', 'FAIL') AS status, failed_count, row_count
FROM (
    SELECT landing_year AS year, landing_month AS month, count(*) AS row_count,
           0::bigint AS row_count_positive,
           count(*) - count(pickup_datetime) AS pickup_datetime_not_null,
           count(*) - count(dropoff_datetime) AS dropoff_datetime_not_null,
           count(*) - count(pickup_date) AS pickup_date_not_null,
           count(*) - count(trip_distance) AS trip_distance_not_null,
           count(*) - count(fare_amount) AS fare_amount_not_null,
           count(*) - count(total_amount) AS total_amount_not_null,
           count(*) - count(pickup_location_id) AS pickup_location_id_not_null,
           count(*) - count(dropoff_location_id) AS dropoff_location_id_not_null,
           count(*) FILTER (trip_distance <= 0) AS trip_distance_positive,
           count(*) FILTER (fare_amount < 0) AS fare_amount_non_negative,
           count(*) FILTER (total_amount < 0) AS total_amount_non_negative,
           count(*) FILTER (seconds <= 0) AS duration_positive,
           count(*) FILTER (seconds > 86400) AS duration_reasonable,
           count(*) FILTER (pickup_date > DATE '2026-06-01') AS no_future_pickup_dates,
           count(pickup_datetime) FILTER (NOT in_month) AS expected_year_month
    FROM landed WHERE is_expected GROUP BY landing_year, landing_month
) UNPIVOT (failed_count FOR rule_name IN (COLUMNS(* EXCLUDE (year, month, row_count))))
