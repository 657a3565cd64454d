SELECT coalesce(sent.pickup_date, filed.pickup_date) AS pickup_date,
       count(*) FILTER (sent.source IS NOT NULL AND filed.source IS NOT NULL) AS shared_trips,
       count(*) FILTER (filed.source IS NULL) AS feed_only_trips,
       count(*) FILTER (sent.source IS NULL) AS file_only_trips,
       coalesce(sum(sent.total_amount) FILTER (filed.source IS NULL), 0) AS feed_only_revenue
FROM feed_trips AS sent FULL JOIN trips AS filed ON sent.trip_key IS NOT DISTINCT FROM filed.trip_key
GROUP BY 1
