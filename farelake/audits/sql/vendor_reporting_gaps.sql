WITH pickups AS (SELECT vendor_id, pickup_datetime FROM bronze WHERE vendor_id IS NOT NULL),
gaps AS (
    SELECT vendor_id, lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
           pickup_datetime AS gap_end
    FROM pickups QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
)
SELECT gaps.*, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
       count(pickups.vendor_id) AS other_vendor_rows
FROM gaps LEFT JOIN pickups ON pickup_datetime > gap_start AND pickup_datetime < gap_end
GROUP BY ALL
