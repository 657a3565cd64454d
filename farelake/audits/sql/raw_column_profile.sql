WITH cells AS (
    SELECT landing_year, landing_month, column_name,
           column_name NOT LIKE 'tpep%' AND column_name != 'store_and_fwd_flag' AS is_numeric,
           CASE WHEN NOT is_numeric THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN isfinite(cell::double) THEN cell END
               AS value,
           if(is_numeric, try_cast(value AS double), NULL) AS number
    FROM (SELECT landing_year, landing_month, COLUMNS(* EXCLUDE (landing_year, landing_month))::varchar
          FROM landing_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (landing_year, landing_month))))
)
SELECT landing_year, landing_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       sum(number::decimal(38, 6))::double / count(number) AS mean_value
FROM cells GROUP BY ALL
