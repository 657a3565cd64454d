WITH leaving AS (
    SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n
    FROM trips GROUP BY ALL
),
coming AS (
    SELECT dropoff_location_id AS location_id, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS n
    FROM trips GROUP BY ALL
)
SELECT location_id, hour_start, coalesce(leaving.n, 0) AS departures, coalesce(coming.n, 0) AS arrivals,
       arrivals - departures AS net_flow,
       (sum(net_flow) OVER (PARTITION BY location_id, hour_start::date ORDER BY hour_start))::bigint AS day_balance
FROM leaving FULL JOIN coming USING (location_id, hour_start)
