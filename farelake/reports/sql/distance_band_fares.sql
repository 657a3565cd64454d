SELECT pickup_year, band_start, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_year) AS trip_share,
       avg(fare_amount) AS avg_fare, stddev_samp(fare_amount) AS fare_stddev,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM (SELECT *, list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20, 50] IF miles <= trip_distance]) AS band_start
      FROM trips)
GROUP BY pickup_year, band_start
