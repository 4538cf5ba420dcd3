-- The verifications that changed after 13:55 on 2025-03-17, and that day's open ones.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), current_codes AS (
    SELECT * FROM order_verifications
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_updated DESC) = 1
)
SELECT order_id, rider_id, app_version, order_status, is_verified, timestamp_updated,
       timestamp_updated > TIMESTAMP '2025-03-17 13:55:00' AS changed,
       CASE
           WHEN order_time::DATE IS DISTINCT FROM DATE '2025-03-17' THEN NULL
           WHEN app_version BETWEEN 18 AND 29 AND is_verified = 0 THEN 'unverified'
           WHEN app_version >= 30 AND order_status IN (0, 1, 2, 3, 4, 8) THEN 'in_progress'
       END AS open_reason
FROM current_codes JOIN current_orders USING (order_id) JOIN riders USING (rider_id)
WHERE changed OR open_reason IS NOT NULL
