SELECT pickup_year, pickup_month, pickup_borough, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month, pickup_borough) AS payment_share,
       count(*) FILTER (counts AND tip_amount > 0) AS tipped_trips,
       sum(tip_amount) FILTER (counts) / sum(fare_amount) FILTER (counts) AS tip_rate,
       median(tip_amount) FILTER (counts) AS median_tip
FROM (SELECT *, fare_amount > 0 AND tip_amount >= 0 AS counts FROM silver)
GROUP BY pickup_year, pickup_month, pickup_borough, payment_type
