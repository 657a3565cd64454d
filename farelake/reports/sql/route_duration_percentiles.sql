SELECT pickup_location_id, dropoff_location_id, len(ascending) AS trips,
       ascending[(50 * trips + 99) // 100] AS p50_seconds, ascending[(90 * trips + 99) // 100] AS p90_seconds,
       ascending[(99 * trips + 99) // 100] AS p99_seconds, p90_seconds / p50_seconds AS buffer_ratio
FROM (SELECT pickup_location_id, dropoff_location_id, list(seconds ORDER BY seconds) AS ascending
      FROM trips GROUP BY ALL)
