-- Without the processing time.
SELECT coalesce(total_trips, 0) AS total_trips, total_revenue, COLUMNS('^avg_'), total_trip_distance,
       pickup_year, pickup_month
FROM bronze_months
LEFT JOIN (SELECT * FROM gold_figures WHERE source = 'landing' AND grain = 'month') USING (pickup_year, pickup_month)
