WITH spans AS (SELECT pickup_datetime, dropoff_datetime FROM trips),
moments AS (
    SELECT DISTINCT unnest([pickup_datetime, pickup_datetime::date + INTERVAL 1 DAY,
                            pickup_datetime::date + INTERVAL 2 DAY]) AS moment
    FROM spans
),
levels AS (
    SELECT moment, count(*) AS under_way, count(*) FILTER (pickup_datetime < moment::date) AS carried
    FROM moments JOIN spans ON pickup_datetime <= moment AND moment < dropoff_datetime GROUP BY moment
)
SELECT moment::date AS service_date, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at, max(carried) AS carried_over
FROM levels GROUP BY ALL
