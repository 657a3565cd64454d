-- Without the processing time.
SELECT pickup_borough, pickup_zone, pickup_service_zone, total_trips, total_revenue, COLUMNS('^avg_'),
       pickup_year, pickup_month
FROM gold_figures WHERE source = 'landing' AND grain = 'zone'
