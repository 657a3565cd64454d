SELECT pickup_year, pickup_month, borough AS pickup_borough, zone AS pickup_zone, service_zone AS pickup_service_zone,
       count(*) AS total_trips, round(sum(exact_total), 2)::double AS total_revenue
FROM (SELECT *, (SELECT max(released_on) FROM releases WHERE released_on <= pickup_date) AS release FROM trips)
LEFT JOIN release_zones ON released_on = release AND location_id = pickup_location_id
GROUP BY ALL
