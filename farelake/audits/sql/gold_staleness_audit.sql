WITH all_trips AS (
    SELECT pickup_year, pickup_month, pickup_date, pickup_location_id, trip_key, bool_or(in_month) AS published
    FROM landed WHERE in_period AND is_clean GROUP BY ALL
),
contributions AS (
    SELECT unnest(['daily_trip_summary', 'monthly_revenue_summary', 'zone_trip_summary']) AS table_name,
           unnest([[pickup_date::text], [], [borough, zone, service_zone]]) AS line,
           pickup_year, pickup_month, published
    FROM all_trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
    UNION ALL SELECT 'monthly_revenue_summary', [], pickup_year, pickup_month, true FROM bronze_months
),
lines AS (
    SELECT table_name, pickup_year, pickup_month, line, bool_or(published) AS is_stored, bool_and(published) AS is_whole
    FROM contributions GROUP BY ALL
)
SELECT table_name, pickup_year, pickup_month, count(*) FILTER (is_whole) AS matching_rows,
       count(*) FILTER (is_stored AND NOT is_whole) AS stale_rows, count(*) FILTER (NOT is_stored) AS missing_rows,
       0::bigint AS surplus_rows
FROM lines GROUP BY table_name, pickup_year, pickup_month
