SELECT pickup_year, pickup_month, vendor_id, charge, count(*) FILTER (value != 0) AS charged_trips,
       count(*) - count(value) AS unknown_trips, round(sum(value::decimal(30, 6)), 2)::double AS amount
FROM trips UNPIVOT INCLUDE NULLS (value FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee))
GROUP BY ALL
