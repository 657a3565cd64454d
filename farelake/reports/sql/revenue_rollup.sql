SELECT CASE grouping(pickup_year, pickup_month, pickup_borough, pickup_zone)
           WHEN 0 THEN 'ZONE' WHEN 1 THEN 'BOROUGH' WHEN 3 THEN 'MONTH' WHEN 7 THEN 'YEAR' ELSE 'TOTAL' END AS level,
       pickup_year, pickup_month, pickup_borough, pickup_zone, count(*) AS trips, sum(total_amount) AS revenue,
       avg(fare_amount) AS avg_fare, count(DISTINCT pickup_date) AS active_days
FROM silver GROUP BY ROLLUP (pickup_year, pickup_month, pickup_borough, pickup_zone) HAVING count(*) > 0
