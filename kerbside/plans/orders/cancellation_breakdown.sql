-- Cancellations per cluster and reason.
-- The CASE lists of codes give the labels that dashboards show.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), totals AS (
    SELECT cluster_id, count(*) AS all_orders, count(*) FILTER (order_status = 302) AS all_cancelled
    FROM current_orders
    GROUP BY cluster_id
)
SELECT cluster_id,
       coalesce(CASE cancel_reason
                    WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer'
                    WHEN 1 THEN 'No Rider Assigned' WHEN 2 THEN 'Rider late for pickup'
                    WHEN 3 THEN 'Double Order Punched' WHEN 4 THEN 'Other Reasons'
                END, 'unknown') AS reason,
       count(*) AS cancelled, count(accept_time) AS after_accept,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS lost_amount,
       cancelled / all_cancelled AS share_of_cancelled, cancelled / all_orders AS share_of_orders
FROM current_orders JOIN totals USING (cluster_id)
WHERE order_status = 302
GROUP BY cluster_id, reason, all_orders, all_cancelled
