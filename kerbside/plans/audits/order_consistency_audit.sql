-- The rules that each current order breaks.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), findings(order_id, finding) AS (
    SELECT order_id, 'times_out_of_order'
    FROM (SELECT order_id,
                 [t FOR t IN [order_time, allot_time, accept_time, pickup_time, delivered_time] IF t IS NOT NULL]
                     AS times
          FROM current_orders)
    WHERE times != list_sort(times)
    UNION ALL
    SELECT order_id, 'accepted_flag_contradicts_time' FROM current_orders
    WHERE (accepted_flag = 0) != (accept_time IS NULL)
    UNION ALL
    SELECT order_id, 'pickup_flag_contradicts_time' FROM current_orders WHERE (pickup_flag = 0) != (pickup_time IS NULL)
    UNION ALL
    SELECT order_id, 'delivered_flag_contradicts_time' FROM current_orders
    WHERE (delivered_flag = 0) != (delivered_time IS NULL)
    UNION ALL
    SELECT order_id, 'accepted_flag_contradicts_status' FROM current_orders
    WHERE (order_status IN (3, 4, 5, 8) AND accepted_flag = 0) OR (order_status IN (0, 1, 2) AND accepted_flag != 0)
    UNION ALL
    SELECT order_id, 'pickup_flag_contradicts_status' FROM current_orders
    WHERE (order_status IN (4, 5) AND pickup_flag = 0) OR (order_status IN (0, 1, 2, 3, 8) AND pickup_flag != 0)
    UNION ALL
    SELECT order_id, 'delivered_flag_contradicts_status' FROM current_orders
    WHERE (order_status = 5 AND delivered_flag = 0) OR (order_status != 5 AND delivered_flag != 0)
    UNION ALL
    SELECT order_id, 'delivered_without_time' FROM current_orders WHERE order_status = 5 AND delivered_time IS NULL
    UNION ALL
    SELECT order_id, 'delivered_without_rider' FROM current_orders WHERE order_status = 5 AND rider_id IS NULL
    UNION ALL
    SELECT order_id, 'never_closed' FROM current_orders
    WHERE order_status IN (0, 1, 2, 3, 4, 8) AND coalesce(scheduled_time, order_time) < TIMESTAMP '2025-03-16 14:00:00'
    UNION ALL
    SELECT order_id, 'negative_amount' FROM current_orders WHERE amount < 0
)
SELECT order_id, finding, order_status, cluster_id, rider_id, last_updated
FROM findings JOIN current_orders USING (order_id)
