WITH monthly AS (
    SELECT pickup_year, pickup_month, pickup_location_id, round(sum(exact_total), 2) AS revenue FROM trips GROUP BY ALL
),
ranked AS (
    SELECT *, pickup_year * 12 + pickup_month AS serial, (rank() OVER richest_first)::int AS revenue_rank,
           sum(revenue) OVER richest_first / nullif(sum(revenue) OVER (PARTITION BY pickup_year, pickup_month), 0)
               AS cumulative_share
    FROM monthly WINDOW richest_first AS (PARTITION BY pickup_year, pickup_month ORDER BY revenue DESC)
)
SELECT pickup_year, pickup_month, pickup_location_id, revenue::double AS total_revenue, revenue_rank, cumulative_share,
       previous_rank
FROM ranked
LEFT JOIN (SELECT pickup_location_id, serial + 1 AS serial, revenue_rank AS previous_rank FROM ranked)
USING (pickup_location_id, serial)
