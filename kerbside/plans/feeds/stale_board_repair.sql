-- The rows of a same-day board that newer versions have overtaken.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), board AS (
    SELECT * FROM delivery_orders
    WHERE order_status < 10 AND order_source != 9 AND last_updated::DATE = scheduled_time::DATE
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
)
SELECT order_id, b.last_updated AS board_updated, b.order_status AS board_status,
       o.last_updated AS current_updated, o.order_status AS current_status,
       if(o.order_status < 10 AND o.order_source != 9, 'update', 'delete') AS repair
FROM board b JOIN current_orders o USING (order_id)
WHERE o.last_updated > b.last_updated
