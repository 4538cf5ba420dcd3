-- The rows with a null or unknown id, for every column that points to another table.
WITH known(kind, id) AS (
    SELECT 'order', order_id FROM delivery_orders
    UNION SELECT 'request', request_id FROM delivery_requests
    UNION SELECT 'seller', seller_id FROM sellers
    UNION SELECT 'rider', rider_id FROM riders
    UNION SELECT 'cluster', cluster_id FROM service_clusters
    UNION SELECT 'city', city_id FROM service_clusters
), links(link, kind, ids) AS (
    SELECT 'delivery_orders.seller_id', 'seller', list(seller_id) FROM delivery_orders
    UNION ALL SELECT 'delivery_orders.rider_id', 'rider', list(rider_id) FROM delivery_orders
    UNION ALL SELECT 'delivery_orders.cluster_id', 'cluster', list(cluster_id) FROM delivery_orders
    UNION ALL SELECT 'tickets.seller_id', 'seller', list(seller_id) FROM tickets
    UNION ALL SELECT 'tickets.rider_id', 'rider', list(rider_id) FROM tickets
    UNION ALL SELECT 'tickets.cluster_id', 'cluster', list(cluster_id) FROM tickets
    UNION ALL SELECT 'delivery_requests.hub_id', 'cluster', list(hub_id) FROM delivery_requests
    UNION ALL SELECT 'delivery_requests.dispatch_center_id', 'cluster', list(dispatch_center_id) FROM delivery_requests
    UNION ALL SELECT 'delivery_requests.cluster_id', 'cluster', list(cluster_id) FROM delivery_requests
    UNION ALL SELECT 'delivery_requests.rider_id', 'rider', list(rider_id) FROM delivery_requests
    UNION ALL SELECT 'rider_locations.rider_id', 'rider', list(rider_id) FROM rider_locations
    UNION ALL SELECT 'rider_attendance.rider_id', 'rider', list(rider_id) FROM rider_attendance
    UNION ALL SELECT 'rider_sessions.rider_id', 'rider', list(rider_id) FROM rider_sessions
    UNION ALL SELECT 'order_calls.order_id', 'order', list(order_id) FROM order_calls
    UNION ALL SELECT 'order_verifications.order_id', 'order', list(order_id) FROM order_verifications
    UNION ALL SELECT 'request_state_log.request_id', 'request', list(request_id) FROM request_state_log
    UNION ALL SELECT 'riders.cluster_id', 'cluster', list(cluster_id) FROM riders
    UNION ALL SELECT 'sellers.city_id', 'city', list(city_id) FROM sellers
), broken AS (
    SELECT * FROM (SELECT link, kind, unnest(ids) AS id FROM links) ANTI JOIN known USING (kind, id)
)
SELECT l.link, l.total_rows, count(b.link) - count(b.id) AS null_rows,
       count(b.id) AS unknown_rows, count(DISTINCT b.id) AS unknown_ids
FROM (SELECT link, coalesce(len(ids), 0) AS total_rows FROM links) l
LEFT JOIN broken b ON b.link = l.link
GROUP BY l.link, l.total_rows
