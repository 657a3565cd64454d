WITH merged AS (
    SELECT pickup_year, pickup_month, trip_key, exact_total, bool_or(source = 'feed') AS in_feed
    FROM (SELECT * FROM trips UNION ALL SELECT * FROM feed_trips) GROUP BY ALL
)
SELECT pickup_year, pickup_month, count(*) AS total_trips, round(sum(exact_total), 2)::double AS total_revenue,
       bool_or(in_feed) AS refreshed
FROM merged GROUP BY ALL
