WITH daily AS (
    SELECT pickup_location_id, pickup_date, count(*) AS n, sum(total_amount) AS revenue FROM trips GROUP BY ALL
),
series AS (
    SELECT pickup_location_id, pickup_date, coalesce(n, 0) AS trips, coalesce(revenue, 0) AS revenue
    FROM (SELECT pickup_location_id, min(pickup_date) AS first_date FROM daily GROUP BY ALL)
    JOIN period_days ON pickup_date >= first_date
    LEFT JOIN daily USING (pickup_location_id, pickup_date)
)
SELECT pickup_location_id, pickup_date, trips,
       (sum(trips) OVER one_week)::bigint AS trips_7d, (sum(trips) OVER four_weeks)::bigint AS trips_28d,
       sum(revenue) OVER one_week AS revenue_7d, sum(revenue) OVER four_weeks AS revenue_28d
FROM series
WINDOW one_week AS (PARTITION BY pickup_location_id ORDER BY pickup_date ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY pickup_location_id ORDER BY pickup_date ROWS 27 PRECEDING)
