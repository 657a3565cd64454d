-- The views that the plain SQL of the named queries starts from, in DuckDB's dialect.
WITH raw_records AS NOT MATERIALIZED (
    SELECT 'landing' AS source, * FROM landing_trips
    UNION ALL BY NAME SELECT 'reissue' AS source, * FROM reissued_trips
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM trip_feed
),
records AS NOT MATERIALIZED (
    SELECT source, landing_year, landing_month, delivered_at, message_id, received_at,
           try_cast(vendorid AS int) AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           try_cast(ratecodeid AS int) AS rate_code_id,
           store_and_fwd_flag AS store_and_forward_flag,
           try_cast(pulocationid AS int) AS pickup_location_id,
           try_cast(dolocationid AS int) AS dropoff_location_id,
           try_cast(payment_type AS int) AS payment_type,
           if(isfinite(COLUMNS('_count$|_distance$|_amount$|_surcharge$|_fee$|_tax$|^extra$')),
              COLUMNS('_count$|_distance$|_amount$|_surcharge$|_fee$|_tax$|^extra$'), NULL)
    FROM raw_records
),
judged AS NOT MATERIALIZED (
    SELECT *,
           pickup_datetime::date AS pickup_date,
           year(pickup_datetime)::int AS pickup_year,
           month(pickup_datetime)::int AS pickup_month,
           epoch(date_trunc('second', pickup_datetime))::bigint AS pickup_second,
           epoch(date_trunc('second', dropoff_datetime))::bigint AS dropoff_second,
           dropoff_second - pickup_second AS seconds,
           round(seconds / 60, 2) AS trip_duration_minutes,
           try_cast(total_amount AS decimal(30, 6)) AS exact_total,
           landing_year BETWEEN 2023 AND 2025 AND landing_month BETWEEN 1 AND 12 AS is_expected,
           coalesce(pickup_year BETWEEN 2023 AND 2025, false) AS in_period,
           coalesce(pickup_year = landing_year AND pickup_month = landing_month, false) AS in_month,
           coalesce(trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0 AND seconds BETWEEN 1 AND 86400
                    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL, false) AS is_clean,
           struct_pack(vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
                       trip_distance, fare_amount, total_amount) AS trip_key,
           struct_pack(passenger_count, rate_code_id, store_and_forward_flag, payment_type, extra, mta_tax, tip_amount,
                       tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee) AS details
    FROM records
),
landed AS NOT MATERIALIZED (SELECT * FROM judged WHERE source = 'landing'),
reissued AS NOT MATERIALIZED (SELECT * FROM judged WHERE source = 'reissue'),
messages AS NOT MATERIALIZED (SELECT * FROM judged WHERE source = 'feed'),
bronze AS (SELECT * FROM landed WHERE in_period AND in_month),
trips AS (SELECT * FROM bronze WHERE is_clean QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY details) = 1),
silver AS (
    SELECT trips.*,
           origin.borough AS pickup_borough, origin.zone AS pickup_zone, origin.service_zone AS pickup_service_zone,
           goal.borough AS dropoff_borough, goal.zone AS dropoff_zone, goal.service_zone AS dropoff_service_zone
    FROM trips
    LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
    LEFT JOIN zone_lookup AS goal ON goal.locationid = dropoff_location_id
),
new_files AS (
    SELECT * FROM reissued WHERE in_period AND in_month
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY landing_year, landing_month)
),
rows_in_force AS (
    SELECT * FROM new_files
    UNION ALL SELECT * FROM bronze ANTI JOIN new_files USING (pickup_year, pickup_month)
),
feed_trips AS (
    SELECT * FROM messages WHERE in_period AND is_clean
    QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY received_at DESC, message_id DESC) = 1
),
on_time_trips AS (
    SELECT unnest(trip_key) FROM messages
    WHERE in_period AND is_clean AND received_at BETWEEN pickup_datetime AND pickup_datetime + INTERVAL 2 HOUR
    GROUP BY trip_key
),
period_days AS (SELECT (DATE '2023-01-01' + range::int) AS pickup_date FROM range(1096)),
period_months AS (
    SELECT DISTINCT year(pickup_date)::int AS pickup_year, month(pickup_date)::int AS pickup_month FROM period_days
),
bronze_months AS (SELECT pickup_year, pickup_month, count(*) AS bronze_rows FROM bronze GROUP BY ALL),
silver_months AS (
    SELECT pickup_year, pickup_month, count(*) AS silver_rows, count(DISTINCT pickup_date) AS pickup_dates,
           round(sum(exact_total), 2)::double AS total_revenue
    FROM trips GROUP BY ALL
),
-- The measured columns in whole millionths, for means that are rounded half up in integers.
in_millionths AS NOT MATERIALIZED (
    SELECT source, pickup_year, pickup_month, pickup_date, pickup_borough, pickup_zone, pickup_service_zone,
           (COLUMNS(['total_amount', 'fare_amount', 'trip_distance', 'trip_duration_minutes'])::decimal(30, 6)
            * 1000000)::hugeint
    FROM (SELECT * FROM silver UNION ALL BY NAME SELECT * FROM feed_trips)
),
gold_figures AS NOT MATERIALIZED (
    SELECT source, pickup_year, pickup_month, pickup_date, pickup_borough, pickup_zone, pickup_service_zone,
           CASE WHEN grouping(pickup_date) = 0 THEN 'day' WHEN grouping(pickup_zone) = 0 THEN 'zone' ELSE 'month' END
               AS grain,
           count(*) AS total_trips,
           (sum(total_amount) + 5000) // 10000 / 100 AS total_revenue,
           (sum(total_amount) // count(*) + 5000) // 10000 / 100 AS avg_total_amount,
           (sum(fare_amount) // count(*) + 5000) // 10000 / 100 AS avg_fare_amount,
           (sum(trip_distance) // count(*) + 5000) // 10000 / 100 AS avg_trip_distance,
           (sum(trip_duration_minutes) // count(*) + 5000) // 10000 / 100 AS avg_trip_duration_minutes,
           (sum(trip_distance) + 5000) // 10000 / 100 AS total_trip_distance
    FROM in_millionths
    GROUP BY source, pickup_year, pickup_month,
             GROUPING SETS ((pickup_date), (pickup_borough, pickup_zone, pickup_service_zone), ())
),
release_fields AS (
    SELECT released_on, line_no,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM zone_csv_lines WHERE line_no != 1 AND trim(line_text, ' ') != ''
),
release_lines AS (
    SELECT released_on, line_no,
           if(regexp_full_match(fields[1], '[0-9]+'), try_cast(fields[1] AS int), NULL) AS location_id,
           fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
    FROM release_fields
),
release_zones AS (
    SELECT * FROM release_lines WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY released_on, location_id ORDER BY line_no) = 1
),
releases AS (SELECT DISTINCT released_on FROM zone_csv_lines),
drifted_columns AS (
    SELECT file_id, position, entry.column_name AS spelling, lower(spelling) AS name, entry.column_type AS type
    FROM (SELECT file_id, unnest(file_columns) AS entry, generate_subscripts(file_columns, 1) AS position
          FROM drifted_files)
    QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY position) = 1
),
drifted_cells AS (
    SELECT row_id, file_id, name, cells[position] AS cell, trim(cell, ' ') AS bare,
           if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(bare AS double)),
              try_cast(bare AS double), NULL) AS number,
           try_cast(trunc(number) AS int) AS whole,
           if(regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
              try_cast(bare[:26] AS timestamp), NULL) AS moment
    FROM drifted_rows JOIN drifted_columns USING (file_id)
),
drifted_records AS (
    SELECT row_id, landing_year, landing_month,
           list(name) @> ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                          'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
                          'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                          'improvement_surcharge', 'total_amount'] AS is_complete,
           max(whole) FILTER (name = 'vendorid') AS vendor_id,
           max(moment) FILTER (name = 'tpep_pickup_datetime') AS pickup_datetime,
           max(moment) FILTER (name = 'tpep_dropoff_datetime') AS dropoff_datetime,
           max(number) FILTER (name = 'passenger_count') AS passenger_count,
           max(number) FILTER (name = 'trip_distance') AS trip_distance,
           max(whole) FILTER (name = 'ratecodeid') AS rate_code_id,
           max(cell) FILTER (name = 'store_and_fwd_flag') AS store_and_forward_flag,
           max(whole) FILTER (name = 'pulocationid') AS pickup_location_id,
           max(whole) FILTER (name = 'dolocationid') AS dropoff_location_id,
           max(whole) FILTER (name = 'payment_type') AS payment_type,
           max(number) FILTER (name = 'fare_amount') AS fare_amount,
           max(number) FILTER (name = 'extra') AS extra,
           max(number) FILTER (name = 'mta_tax') AS mta_tax,
           max(number) FILTER (name = 'tip_amount') AS tip_amount,
           max(number) FILTER (name = 'tolls_amount') AS tolls_amount,
           max(number) FILTER (name = 'improvement_surcharge') AS improvement_surcharge,
           max(number) FILTER (name = 'total_amount') AS total_amount,
           max(number) FILTER (name = 'congestion_surcharge') AS congestion_surcharge,
           max(number) FILTER (name = 'airport_fee') AS airport_fee
    FROM drifted_cells JOIN drifted_files USING (file_id)
    GROUP BY row_id, landing_year, landing_month
)
