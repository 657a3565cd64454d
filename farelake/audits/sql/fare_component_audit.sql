WITH gaps AS (
    SELECT *, exact_total - coalesce(list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount,
              improvement_surcharge, congestion_surcharge, airport_fee]::decimal(30, 6)[]), 0) AS gap
    FROM bronze WHERE total_amount IS NOT NULL
)
SELECT pickup_year, pickup_month, vendor_id, count(*) AS checked_rows,
       count(*) FILTER (gap > 0.01) AS over_rows, count(*) FILTER (gap < -0.01) AS under_rows,
       sum(gap)::double AS net_gap, max(abs(gap))::double AS max_abs_gap
FROM gaps GROUP BY ALL
