-- Without the three lineage columns.
SELECT * RENAME (landing_year AS pickup_year, landing_month AS pickup_month)
FROM landing_trips
WHERE landing_year BETWEEN 2023 AND 2025
  AND year(tpep_pickup_datetime) = landing_year AND month(tpep_pickup_datetime) = landing_month
