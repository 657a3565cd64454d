WITH counts AS (SELECT pickup_borough, pickup_date, count(*) AS trips FROM silver GROUP BY ALL),
series AS (
    SELECT pickup_borough, pickup_date, sum(trips)::bigint AS trips
    FROM (SELECT * FROM counts
          UNION ALL SELECT pickup_borough, unnest((SELECT list(pickup_date) FROM period_days)), 0
          FROM (SELECT DISTINCT pickup_borough FROM counts))
    GROUP BY ALL
),
compared AS (
    SELECT *, median(trips) OVER (PARTITION BY pickup_borough, isodow(pickup_date) ORDER BY pickup_date
                                  ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
    FROM series
)
SELECT *, CASE WHEN trips < baseline / 2 THEN 'LOW' WHEN trips > baseline * 1.5 THEN 'HIGH' ELSE 'NORMAL' END AS verdict
FROM compared WHERE pickup_date >= DATE '2023-02-26'
