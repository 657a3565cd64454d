SELECT year, month, row_count, if(failed = 0, 'PASS', 'FAIL') AS status,
       16::bigint AS total_checks, 16 - failed AS passed_checks, failed AS failed_checks
FROM (
    SELECT landing_year::bigint AS year, landing_month::bigint AS month, count(*) AS row_count,
           len([broken FOR broken IN [
               bool_or(pickup_datetime IS NULL), bool_or(dropoff_datetime IS NULL), bool_or(pickup_date IS NULL),
               bool_or(trip_distance IS NULL), bool_or(fare_amount IS NULL), bool_or(total_amount IS NULL),
               bool_or(pickup_location_id IS NULL), bool_or(dropoff_location_id IS NULL),
               min(trip_distance) <= 0, min(fare_amount) < 0, min(total_amount) < 0,
               min(seconds) <= 0, max(seconds) > 86400, max(pickup_date) > DATE '2026-06-01',
               bool_or(pickup_datetime IS NOT NULL AND NOT in_month)] IF broken]) AS failed
    FROM landed WHERE is_expected GROUP BY landing_year, landing_month
)
