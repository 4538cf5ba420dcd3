-- The service-level board after all orders and calls.
WITH shown AS (
    SELECT o.order_id, order_time::DATE AS order_date, o.seller_id, s.outlet_name, s.chain_id, o.cluster_id,
           c.cluster_name, c.city, o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name,
           order_time, allot_time, pickup_time, delivered_time, last_updated,
           coalesce(s.slas[1].pickup_sla, 15) AS pickup_sla, coalesce(s.slas[1].delivered_sla, 45) AS delivered_sla
    FROM delivery_orders o
    JOIN sellers s ON s.seller_id = o.seller_id
    JOIN service_clusters c ON c.cluster_id = o.cluster_id
    LEFT JOIN riders r ON r.rider_id = o.rider_id
    WHERE last_updated::DATE = order_time::DATE
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY last_updated DESC) = 1
)
SELECT shown.*,
       count(*) FILTER (lower(rtrim(call_to, ' ')) = 'rider') AS rider_calls,
       count(*) FILTER (lower(rtrim(call_to, ' ')) = 'seller') AS seller_calls,
       max(created) AS last_called_at,
       if(pickup_time < order_time + to_minutes(pickup_sla), 1, 0) AS met_pickup_sla,
       if(delivered_time < order_time + to_minutes(delivered_sla), 1, 0) AS met_delivery_sla,
       met_pickup_sla * met_delivery_sla AS met_sla
FROM shown
LEFT JOIN order_calls k ON k.order_id = shown.order_id AND (created IS NULL OR created::DATE <= order_date)
GROUP BY ALL
