WITH slots AS (
    SELECT pickup_location_id, isodow(pickup_date)::int AS weekday, hour(pickup_datetime)::int AS pickup_hour,
           count(*) AS trips, avg(total_amount) AS avg_total
    FROM trips GROUP BY ALL
)
SELECT pickup_location_id, weekday, pickup_hour, trips, trips / dates AS trips_per_day, avg_total,
       row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, weekday, pickup_hour) = 1 AS is_peak
FROM slots JOIN (SELECT isodow(pickup_date)::int AS weekday, count(*) AS dates FROM period_days GROUP BY ALL)
USING (weekday)
