WITH filed AS (SELECT * FROM bronze UNION ALL SELECT * FROM reissued WHERE in_period AND in_month),
files AS (SELECT pickup_year, pickup_month, delivered_at, count(*) AS bronze_rows FROM filed GROUP BY ALL),
kept AS (
    SELECT pickup_year, pickup_month, delivered_at, count(*) AS trips, round(sum(exact_total), 2)::double AS revenue
    FROM (SELECT DISTINCT pickup_year, pickup_month, delivered_at, trip_key, exact_total FROM filed WHERE is_clean)
    GROUP BY ALL
)
SELECT files.*,
       (row_number() OVER (same_month ORDER BY files.delivered_at NULLS FIRST))::int AS version,
       coalesce(trips, 0) AS silver_rows, revenue AS total_revenue, if(trips > 0, 'PASS', 'FAIL') AS quality_status,
       row_number() OVER (same_month ORDER BY trips IS NULL, files.delivered_at DESC NULLS LAST) = 1 AS in_force
FROM files LEFT JOIN kept
    ON kept.pickup_year = files.pickup_year AND kept.pickup_month = files.pickup_month
    AND kept.delivered_at IS NOT DISTINCT FROM files.delivered_at
WINDOW same_month AS (PARTITION BY files.pickup_year, files.pickup_month)
