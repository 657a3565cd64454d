SELECT pickup_year, pickup_month, count(*) AS bronze_rows, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, sum(exact_total)::double AS sum_total_amount
FROM bronze GROUP BY ALL
