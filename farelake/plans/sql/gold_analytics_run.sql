WITH zone_months AS (
    SELECT pickup_year, pickup_month, count(DISTINCT (pickup_borough, pickup_zone, pickup_service_zone)) AS zones
    FROM silver GROUP BY ALL
)
SELECT unnest(['daily_trip_summary', 'monthly_revenue_summary', 'zone_trip_summary']) AS table_name,
       pickup_year AS year, pickup_month AS month, if(bronze_rows > 0, 'OK', 'FAILED') AS status,
       unnest(if(bronze_rows > 0, [coalesce(pickup_dates, 0), 1, coalesce(zones, 0)], [])) AS rows_written,
       if(bronze_rows > 0, coalesce(silver_rows, 0), NULL) AS total_trips
FROM period_months
LEFT JOIN bronze_months USING (pickup_year, pickup_month)
LEFT JOIN silver_months USING (pickup_year, pickup_month)
LEFT JOIN zone_months USING (pickup_year, pickup_month)
