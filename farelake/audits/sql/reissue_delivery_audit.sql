WITH deliveries AS (
    SELECT landing_year, landing_month, delivered_at, count(*) AS delivered_rows,
           count(*) FILTER (in_month) AS in_month_rows, count(*) FILTER (in_month AND is_clean) AS clean_rows,
           max(pickup_datetime) FILTER (in_month) AS last_pickup,
           coalesce(list(DISTINCT pickup_date) FILTER (in_month AND is_clean), []) AS days
    FROM reissued GROUP BY ALL
),
compared AS (
    SELECT deliveries.* EXCLUDE (days), count(pickup_date) AS first_clean_rows,
           count(pickup_date) FILTER (NOT list_contains(days, pickup_date)) AS uncovered_rows,
           (count(DISTINCT pickup_date) FILTER (NOT list_contains(days, pickup_date)))::int AS missing_days
    FROM deliveries LEFT JOIN (SELECT landing_year, landing_month, pickup_date FROM bronze WHERE is_clean)
        USING (landing_year, landing_month)
    GROUP BY ALL
)
SELECT * EXCLUDE (uncovered_rows),
       CASE WHEN landing_year NOT BETWEEN 2023 AND 2025 OR landing_month NOT BETWEEN 1 AND 12 THEN 'UNEXPECTED'
            WHEN in_month_rows = 0 THEN 'WRONG_MONTH' WHEN clean_rows = 0 THEN 'NO_TRIPS'
            WHEN clean_rows * 5 < first_clean_rows * 4 OR uncovered_rows * 50 > first_clean_rows THEN 'SHORT'
            ELSE 'OK' END AS verdict
FROM compared
