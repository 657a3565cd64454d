WITH old_trips AS (SELECT trip_key, details AS was FROM trips SEMI JOIN new_files USING (pickup_year, pickup_month)),
new_trips AS (
    SELECT trip_key, details AS now FROM new_files WHERE is_clean
    QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY details) = 1
),
changes AS (
    SELECT *, CASE WHEN was IS NULL THEN 'INSERTED' WHEN now IS NULL THEN 'DELETED' ELSE 'UPDATED' END AS change
    FROM old_trips FULL JOIN new_trips USING (trip_key) WHERE was IS DISTINCT FROM now
)
SELECT unnest(trip_key), change,
       list_where(
           ['airport_fee', 'congestion_surcharge', 'extra', 'improvement_surcharge', 'mta_tax', 'passenger_count',
            'payment_type', 'rate_code_id', 'store_and_forward_flag', 'tip_amount', 'tolls_amount'],
           [differs AND change = 'UPDATED' FOR differs IN [
               was.airport_fee IS DISTINCT FROM now.airport_fee,
               was.congestion_surcharge IS DISTINCT FROM now.congestion_surcharge,
               was.extra IS DISTINCT FROM now.extra,
               was.improvement_surcharge IS DISTINCT FROM now.improvement_surcharge,
               was.mta_tax IS DISTINCT FROM now.mta_tax,
               was.passenger_count IS DISTINCT FROM now.passenger_count,
               was.payment_type IS DISTINCT FROM now.payment_type,
               was.rate_code_id IS DISTINCT FROM now.rate_code_id,
               was.store_and_forward_flag IS DISTINCT FROM now.store_and_forward_flag,
               was.tip_amount IS DISTINCT FROM now.tip_amount,
               was.tolls_amount IS DISTINCT FROM now.tolls_amount]]) AS changed_columns
FROM changes
