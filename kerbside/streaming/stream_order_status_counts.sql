-- Orders and goods value per cluster and status after the whole feed.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
)
SELECT cluster_id, order_status, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM current_orders
GROUP BY cluster_id, order_status
