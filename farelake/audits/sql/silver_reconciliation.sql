SELECT pickup_year AS year, pickup_month AS month, count(*) AS bronze_rows,
       count(DISTINCT trip_key) FILTER (is_clean) AS silver_rows, bronze_rows - silver_rows AS rejected_rows,
       count(*) FILTER (NOT is_clean) AS invalid_rows, rejected_rows - invalid_rows AS duplicate_rows
FROM bronze GROUP BY pickup_year, pickup_month
