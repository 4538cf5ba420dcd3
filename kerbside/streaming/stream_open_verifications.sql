-- The list of unconfirmed codes after all verifications, at 14:00 on 2025-03-17.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), codes AS (
    SELECT *, min(timestamp_updated) OVER (PARTITION BY order_id) AS first_seen
    FROM order_verifications
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_updated DESC) = 1
)
SELECT order_id, rider_id, order_status, attempts_total, timestamp_updated, first_seen,
       date_sub('minute', first_seen, TIMESTAMP '2025-03-17 14:00:00') AS waiting_minutes
FROM codes JOIN current_orders USING (order_id)
WHERE is_verified = 0 AND order_time::DATE = DATE '2025-03-17'
