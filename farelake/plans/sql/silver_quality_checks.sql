-- Without the descriptions. Cleaning enforces every rule but the one that a month has trips.
SELECT pickup_year AS year, pickup_month AS month, rule_name,
       (rule_name = 'row_count_positive' AND silver_rows IS NULL)::bigint AS failed_count,
       if(failed_count = 0, 'PASS', 'FAIL') AS status,
       coalesce(silver_rows, 0) AS row_count
FROM (SELECT *, unnest([
          'row_count_positive', 'pickup_datetime_not_null', 'dropoff_datetime_not_null', 'pickup_date_not_null',
          'trip_distance_not_null', 'fare_amount_not_null', 'total_amount_not_null', 'pickup_location_id_not_null',
          'dropoff_location_id_not_null', 'trip_distance_positive', 'fare_amount_non_negative',
          'total_amount_non_negative', 'duration_positive', 'duration_reasonable', 'no_future_pickup_dates',
          'expected_year_month']) AS rule_name
      FROM bronze_months LEFT JOIN silver_months USING (pickup_year, pickup_month))
