-- Without the time of validation.
WITH loaded AS (
    SELECT run_no, pickup_year, pickup_month, count(DISTINCT trip_key) FILTER (is_clean) AS row_count
    FROM (SELECT 1 AS run_no, * FROM bronze UNION ALL SELECT 2, * FROM rows_in_force) GROUP BY ALL
),
checked AS (
    SELECT *, count(*) FILTER (row_count > 0) OVER (PARTITION BY run_no) = 36 AS passed
    FROM (SELECT unnest([1, 2]) AS run_no, * FROM period_months)
    LEFT JOIN loaded USING (run_no, pickup_year, pickup_month)
)
SELECT run_no, pickup_year AS year, pickup_month AS month, 'silver' AS layer,
       CASE WHEN row_count IS NULL THEN 'RUNTIME_FAILURE' WHEN row_count = 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       row_count, CASE WHEN row_count = 0 THEN ['row_count_positive'] WHEN row_count > 0 THEN [] END AS failed_rules,
       row_count - lag(row_count) OVER (PARTITION BY pickup_year, pickup_month ORDER BY run_no) AS row_change,
       if(passed, 'PASS', 'FAIL') AS overall_status, passed AS gold_logged
FROM checked
