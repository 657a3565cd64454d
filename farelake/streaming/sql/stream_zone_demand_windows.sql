SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips,
       sum(total_amount) AS revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM on_time_trips)
GROUP BY ALL
