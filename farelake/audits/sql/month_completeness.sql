WITH first_landings AS (
    SELECT pickup_year, pickup_month, trip_key, total_amount,
           min(12 * (landing_year - pickup_year) + landing_month - pickup_month)::bigint AS months_late
    FROM landed WHERE in_period AND is_clean GROUP BY ALL
),
lags AS (
    SELECT pickup_year, pickup_month, months_late, count(*) AS trips, sum(total_amount) AS revenue
    FROM first_landings GROUP BY ALL
)
SELECT *, sum(trips) OVER (in_month ORDER BY months_late) / sum(trips) OVER in_month AS known_share
FROM lags WINDOW in_month AS (PARTITION BY pickup_year, pickup_month)
