WITH counts AS (
    SELECT landing_year, landing_month, count(*) AS all_rows, count(pickup_datetime) AS timed,
           count(*) FILTER (in_month) AS own
    FROM landed GROUP BY ALL
)
SELECT landing_year, landing_month, coalesce(all_rows, 0) AS landed_rows,
       coalesce(all_rows - timed, 0) AS null_pickup_rows, coalesce(timed - own, 0) AS stray_rows,
       coalesce(own, 0) AS in_month_rows,
       CASE WHEN expected IS NULL THEN 'UNEXPECTED' WHEN landed_rows = 0 THEN 'MISSING'
            WHEN in_month_rows = 0 THEN 'EMPTY' ELSE 'OK' END AS status
FROM counts
FULL JOIN (SELECT pickup_year AS landing_year, pickup_month AS landing_month, true AS expected FROM period_months)
USING (landing_year, landing_month)
