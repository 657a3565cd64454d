WITH strays AS (
    SELECT pickup_year, pickup_month, count(*) AS stray_rows,
           count(*) FILTER (NOT is_clean) AS invalid_rows,
           count(*) FILTER (is_clean AND known) AS known_rows,
           count(DISTINCT trip_key) FILTER (is_clean AND known IS NULL) AS recovered_trips
    FROM landed LEFT JOIN (SELECT trip_key, true AS known FROM trips) USING (trip_key)
    WHERE in_period AND NOT in_month GROUP BY ALL
)
SELECT strays.*, coalesce(silver_rows, 0) + recovered_trips AS silver_rows
FROM strays LEFT JOIN silver_months USING (pickup_year, pickup_month)
