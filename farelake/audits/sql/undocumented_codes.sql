WITH codes AS (
    SELECT vendor_id, pickup_date, 'rate_code_id' AS column_name, rate_code_id::text AS code
    FROM bronze WHERE rate_code_id NOT IN (1, 2, 3, 5, 99)
    UNION ALL SELECT vendor_id, pickup_date, 'payment_type', payment_type::text
    FROM bronze WHERE payment_type NOT BETWEEN 0 AND 4
    UNION ALL SELECT vendor_id, pickup_date, 'store_and_forward_flag', store_and_forward_flag
    FROM bronze WHERE store_and_forward_flag NOT IN ('N', 'Y')
)
SELECT vendor_id, column_name, code, count(*) AS row_count,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM codes GROUP BY ALL
