SELECT landing_year, landing_month, vendor_id, count(*) AS landed_rows,
       count(*) FILTER (NOT in_month) AS misplaced_rows, count(*) FILTER (in_month AND NOT is_clean) AS invalid_rows,
       count(DISTINCT trip_key) FILTER (in_month AND is_clean) AS usable_trips,
       landed_rows - misplaced_rows - invalid_rows - usable_trips AS duplicate_rows,
       usable_trips / landed_rows AS usable_share
FROM landed WHERE is_expected
GROUP BY landing_year, landing_month, vendor_id
