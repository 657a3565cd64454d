WITH refused AS (
    SELECT landing_year AS pickup_year, landing_month AS pickup_month, count(*) AS refusals
    FROM (SELECT landing_year, landing_month, delivered_at FROM reissued GROUP BY ALL HAVING NOT bool_or(in_month))
    GROUP BY ALL
),
held AS (SELECT pickup_year, pickup_month, delivered_at, count(*) AS held_rows FROM rows_in_force GROUP BY ALL),
kept AS (
    SELECT pickup_year, pickup_month, count(*) AS trips, round(sum(exact_total), 2)::double AS total_revenue
    FROM (SELECT DISTINCT pickup_year, pickup_month, trip_key, exact_total FROM rows_in_force WHERE is_clean)
    GROUP BY ALL
)
SELECT pickup_year, pickup_month, delivered_at, coalesce(refusals, 0) AS refused_deliveries,
       coalesce(held_rows, 0) AS bronze_rows, coalesce(trips, 0) AS silver_rows, total_revenue
FROM period_months
LEFT JOIN refused USING (pickup_year, pickup_month)
LEFT JOIN held USING (pickup_year, pickup_month)
LEFT JOIN kept USING (pickup_year, pickup_month)
