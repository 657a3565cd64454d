SELECT pickup_date, count(*) AS total_trips, round(sum(exact_total), 2)::double AS total_revenue,
       source = 'reissue' AS refreshed
FROM (SELECT DISTINCT source, pickup_date, trip_key, exact_total FROM rows_in_force WHERE is_clean)
GROUP BY ALL
