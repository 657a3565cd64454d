WITH idle AS (
    SELECT *, pickup_date - (row_number() OVER (PARTITION BY pickup_location_id ORDER BY pickup_date))::int AS run
    FROM (SELECT try_cast(locationid AS int) AS pickup_location_id, zone,
                 unnest((SELECT list(pickup_date) FROM period_days)) AS pickup_date
          FROM zone_lookup WHERE pickup_location_id IS NOT NULL)
    ANTI JOIN trips USING (pickup_location_id, pickup_date)
)
SELECT pickup_location_id AS location_id, zone AS zone_name, min(pickup_date) AS first_date,
       max(pickup_date) AS last_date, count(*)::int AS idle_days
FROM idle GROUP BY pickup_location_id, zone, run HAVING count(*) >= 7
