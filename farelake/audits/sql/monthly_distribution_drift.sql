WITH observed AS (
    SELECT pickup_year, pickup_month, measure, value
    FROM trips UNPIVOT (value FOR measure IN (fare_amount, trip_distance, trip_duration_minutes))
),
cuts AS (
    SELECT measure, list_distinct([ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT measure, list(value ORDER BY value) AS ascending FROM observed WHERE pickup_year = 2023 GROUP BY ALL)
),
samples AS (
    SELECT pickup_year, if(pickup_year = 2023, 0, pickup_month) AS pickup_month, measure, (len(cuts) + 1)::int AS bins,
           count(*) AS trips, histogram(len([cut FOR cut IN cuts IF cut < value])) AS per_bin
    FROM observed JOIN cuts USING (measure) GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(per_bin[bin], 0) + 5e-1) / (trips + 5e-1 * bins) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM samples)
)
SELECT p.pickup_year, p.pickup_month, measure, p.trips, p.bins,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p JOIN shares AS q USING (measure, bin)
WHERE p.pickup_year > 2023 AND q.pickup_year = 2023
GROUP BY ALL
