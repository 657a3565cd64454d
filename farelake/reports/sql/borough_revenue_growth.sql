WITH series AS (
    SELECT pickup_borough, pickup_year, pickup_month, count(total_amount) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT pickup_borough, pickup_year, pickup_month, total_amount FROM silver
          UNION ALL BY NAME
          SELECT pickup_borough, unnest((SELECT list(period_months) FROM period_months), recursive := true)
          FROM (SELECT DISTINCT pickup_borough FROM silver))
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY pickup_borough, pickup_year ORDER BY pickup_month) AS year_to_date,
       revenue / nullif(lag(revenue, 1) OVER by_month, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER by_month, 0) AS year_ratio
FROM series WINDOW by_month AS (PARTITION BY pickup_borough ORDER BY pickup_year, pickup_month)
