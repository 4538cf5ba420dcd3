-- The orders of 2025-03-17 that changed or were called about after 09:00.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), clocks AS (
    SELECT order_id, last_updated, max(created) AS last_called_at, count(call_id) AS calls,
           last_updated > TIMESTAMP '2025-03-17 09:00:00' AS changed,
           max(created) > TIMESTAMP '2025-03-17 09:00:00' AS called
    FROM current_orders LEFT JOIN order_calls USING (order_id)
    WHERE order_time::DATE = DATE '2025-03-17'
    GROUP BY order_id, last_updated
)
SELECT order_id, last_updated, last_called_at,
       CASE WHEN changed AND called THEN 'both' WHEN changed THEN 'order' ELSE 'call' END AS changed_by,
       calls, max(greatest(last_updated, last_called_at)) OVER () AS next_position
FROM clocks
WHERE changed OR called
