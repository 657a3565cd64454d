SELECT pickup_year, pickup_month, pickup_borough,
       (row_number() OVER (PARTITION BY pickup_year, pickup_month, pickup_borough
                           ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id))::int AS place,
       pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS revenue
FROM silver GROUP BY pickup_year, pickup_month, pickup_borough, pickup_location_id, dropoff_location_id
QUALIFY place <= 10
