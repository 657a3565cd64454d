SELECT unnest(trip_key), passenger_count, payment_type, tip_amount, message_id, action
FROM (
    SELECT *, 'KEPT' AS action FROM trips ANTI JOIN feed_trips USING (trip_key)
    UNION ALL SELECT *, 'UPDATED' FROM feed_trips SEMI JOIN trips USING (trip_key)
    UNION ALL SELECT *, 'INSERTED' FROM feed_trips ANTI JOIN trips USING (trip_key)
)
