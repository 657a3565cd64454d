SELECT pickup_year, pickup_month, delivered_at, count(*) AS bronze_rows, sum(exact_total)::double AS sum_total_amount
FROM new_files GROUP BY ALL
