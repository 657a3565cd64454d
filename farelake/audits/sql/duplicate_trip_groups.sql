SELECT unnest(trip_key), count(*) AS copies, count(DISTINCT details) AS variants,
       min(tip_amount) AS min_tip, max(tip_amount) AS max_tip
FROM bronze WHERE is_clean GROUP BY trip_key HAVING copies > 1
