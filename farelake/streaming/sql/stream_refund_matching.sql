SELECT refund.message_id AS refund_message_id, -refund.total_amount AS refund_amount,
       charge.message_id AS charge_message_id,
       (floor(epoch(refund.received_at)) - floor(epoch(charge.received_at)))::bigint AS lag_seconds
FROM messages AS refund
LEFT JOIN messages AS charge
    ON charge.vendor_id IS NOT DISTINCT FROM refund.vendor_id
   AND charge.pickup_datetime = refund.pickup_datetime AND charge.dropoff_datetime = refund.dropoff_datetime
   AND charge.pickup_location_id = refund.pickup_location_id AND charge.dropoff_location_id = refund.dropoff_location_id
   AND charge.trip_distance = refund.trip_distance
   AND charge.fare_amount = -refund.fare_amount AND charge.total_amount = -refund.total_amount
   AND charge.received_at BETWEEN refund.received_at - INTERVAL 24 HOUR AND refund.received_at
WHERE refund.total_amount < 0
QUALIFY row_number() OVER (PARTITION BY refund.message_id ORDER BY charge.received_at, charge.message_id) = 1
