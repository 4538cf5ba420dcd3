-- Service-level flags and call counts after all orders and calls.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
)
SELECT order_id, last_updated,
       if(pickup_time < order_time + to_minutes(coalesce(slas[1].pickup_sla, 15)), 1, 0) AS met_pickup_sla,
       if(delivered_time < order_time + to_minutes(coalesce(slas[1].delivered_sla, 45)), 1, 0) AS met_delivery_sla,
       count(*) FILTER (lower(rtrim(call_to, ' ')) = 'rider') AS rider_calls,
       count(*) FILTER (lower(rtrim(call_to, ' ')) = 'seller') AS seller_calls,
       max(created) AS last_called_at
FROM current_orders LEFT JOIN sellers USING (seller_id) LEFT JOIN order_calls USING (order_id)
GROUP BY ALL
