SELECT landing_year, landing_month, unnest(trip_key),
       [reason FOR reason IN [
           if(pickup_datetime IS NULL, 'no_pickup_time', NULL),
           if(dropoff_datetime IS NULL, 'no_dropoff_time', NULL),
           if(pickup_datetime IS NOT NULL AND NOT in_month, 'outside_month', NULL),
           if(trip_distance > 0, NULL, 'bad_distance'),
           if(fare_amount >= 0, NULL, 'bad_fare'),
           if(total_amount >= 0, NULL, 'bad_total'),
           if(seconds <= 0, 'too_short', NULL),
           if(seconds > 86400, 'too_long', NULL),
           if(pickup_location_id IS NULL, 'no_pickup_location', NULL),
           if(dropoff_location_id IS NULL, 'no_dropoff_location', NULL)] IF reason IS NOT NULL] AS reasons
FROM landed WHERE is_expected AND NOT (in_month AND is_clean)
