-- The current orders after the whole feed.
SELECT order_id, last_updated, order_status, seller_id, rider_id, cluster_id, scheduled_time, delivered_time, amount,
       locality
FROM delivery_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
