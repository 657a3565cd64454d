WITH verdicts AS (
    SELECT vendor_id,
           [met IS NOT TRUE FOR met IN [
               dropoff_datetime IS NOT NULL, trip_distance > 0, fare_amount >= 0, total_amount >= 0, seconds > 0,
               seconds <= 86400, pickup_location_id IS NOT NULL, dropoff_location_id IS NOT NULL]] AS failed,
           unnest(range(1, 9)) AS position,
           unnest(['dropoff_present', 'distance_positive', 'fare_non_negative', 'total_non_negative',
                   'duration_positive', 'duration_reasonable', 'pickup_location_present', 'dropoff_location_present'])
               AS rule_name
    FROM bronze
)
SELECT vendor_id, rule_name, count(*) AS checked_rows, count(*) FILTER (failed[position]) AS failing_rows,
       count(*) FILTER (list_position(failed, true) = position) AS first_failing_rows,
       count(*) FILTER (failed[position] AND list_sum(failed::int[]) = 1) AS only_failing_rows
FROM verdicts GROUP BY ALL
