WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id, trip_key, pickup_datetime,
           dropoff_datetime,
           struct_pack(vendor_id, pickup_location_id, dropoff_location_id, trip_distance, fare_amount, total_amount)
               AS alike
    FROM trips
),
links AS MATERIALIZED (
    SELECT one.id, other.id AS other_id
    FROM numbered AS one JOIN numbered AS other USING (alike)
    WHERE one.id != other.id
      AND abs(epoch_us(one.pickup_datetime) - epoch_us(other.pickup_datetime)) <= 30000000
      AND abs(epoch_us(one.dropoff_datetime) - epoch_us(other.dropoff_datetime)) <= 30000000
),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.id, links.other_id FROM reached JOIN links ON links.id = reached.other_id
),
clusters AS (SELECT id, count(*) AS cluster_size, min(other_id) AS keeper_id FROM reached GROUP BY id)
SELECT unnest(member.trip_key), cluster_size, keeper.pickup_datetime AS keeper_pickup,
       keeper.dropoff_datetime AS keeper_dropoff, member.id = keeper_id AS is_keeper
FROM clusters JOIN numbered AS member USING (id) JOIN numbered AS keeper ON keeper.id = keeper_id
