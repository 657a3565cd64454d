-- Without the forecast.
WITH daily AS (SELECT pickup_location_id, pickup_date, count(*) AS n FROM trips GROUP BY ALL),
days AS (SELECT DISTINCT pickup_location_id, unnest(range(28))::int AS day FROM daily WHERE pickup_date < '2025-12-04')
SELECT days.pickup_location_id, DATE '2025-12-04' + day AS pickup_date,
       coalesce(actual.n, 0) AS actual_trips, coalesce(naive.n, 0) AS naive_trips
FROM days
LEFT JOIN daily AS actual
    ON actual.pickup_location_id = days.pickup_location_id AND actual.pickup_date = DATE '2025-12-04' + day
LEFT JOIN daily AS naive
    ON naive.pickup_location_id = days.pickup_location_id AND naive.pickup_date = DATE '2025-11-27' + day % 7
