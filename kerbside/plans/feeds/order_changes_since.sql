-- The first pull under each start rule.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), pulls AS (
    SELECT 'five_minutes' AS start_rule, * FROM current_orders WHERE last_updated > TIMESTAMP '2025-03-17 13:55:00'
    UNION ALL
    SELECT 'one_day', * FROM current_orders WHERE last_updated > TIMESTAMP '2025-03-16 14:00:00'
    UNION ALL
    SELECT 'today', * FROM current_orders WHERE last_updated >= TIMESTAMP '2025-03-17 00:00:00'
)
SELECT start_rule, order_id, last_updated, order_status, seller_id, rider_id, cluster_id,
       max(last_updated) OVER (PARTITION BY start_rule) AS next_position
FROM pulls
