WITH months AS (
    SELECT *, count(bronze_rows) OVER () = 36 AS silver_ran, count(silver_rows) OVER () = 36 AS gold_ran
    FROM period_months
    LEFT JOIN bronze_months USING (pickup_year, pickup_month)
    LEFT JOIN silver_months USING (pickup_year, pickup_month)
)
SELECT pickup_year, pickup_month, coalesce(bronze_rows, 0) AS bronze_rows,
       if(silver_ran, coalesce(silver_rows, 0), NULL) AS silver_rows,
       if(silver_ran, if(months.silver_rows > 0, 'PASS', 'FAIL'), NULL) AS quality_status,
       if(gold_ran, pickup_dates, NULL) AS daily_rows,
       if(gold_ran, total_revenue, NULL) AS total_revenue
FROM months
