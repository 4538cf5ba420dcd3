-- The slot board after the whole order feed.
-- The CASE lists of codes give the labels that dashboards show.
SELECT o.order_id, o.scheduled_time::DATE AS order_date, o.scheduled_time, o.order_time,
       TIMESTAMP '2025-03-17 14:00:00' AS curr_time, o.last_updated, o.coid, s.outlet_name, c.city, c.cluster_name,
       '--' AS atl_th, r.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone,
       o.pickup_flag, o.delivered_flag, o.order_status,
       CASE order_status
           WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received' WHEN 3 THEN 'Accepted'
           WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer' WHEN 7 THEN 'Undelivered'
           WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay' WHEN 112 THEN 'Customer uncontactable'
           WHEN 113 THEN 'Order not accepted by customer' WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order'
           WHEN 404 THEN 'No Rider Found' WHEN 503 THEN 'Rider Rejected Order'
       END AS order_status_str,
       CASE WHEN regexp_matches(rider_name, '(?is)dummy|standby|green.*crate') THEN 'NO' ELSE 'YES' END AS assigned,
       (SELECT CASE
                   WHEN clock BETWEEN '07:00:00' AND '09:29:00' THEN 'S1 (07:00am-09:30am)'
                   WHEN clock BETWEEN '09:30:00' AND '12:00:00' THEN 'S2 (09:30am-12:00pm)'
                   WHEN clock BETWEEN '17:00:00' AND '19:29:00' THEN 'S3 (5:00pm-07:30pm)'
                   WHEN clock BETWEEN '19:30:00' AND '22:00:00' THEN 'S4 (7:30pm-10:00pm)'
                   ELSE 'other'
               END
        FROM (SELECT (o.scheduled_time + INTERVAL 330 MINUTE)::TIME AS clock)) AS slot,
       CASE
           WHEN order_status NOT IN (6, 302) AND pickup_flag != 0 AND delivered_flag = 0 THEN 'undelivered'
           WHEN order_status NOT IN (0, 302) AND pickup_flag = 0 THEN 'unpicked'
           WHEN order_status = 0 THEN 'unassigned'
       END AS tracker
FROM delivery_orders o
JOIN sellers s ON s.seller_id = o.seller_id
LEFT JOIN riders r ON r.rider_id = o.rider_id
LEFT JOIN service_clusters c ON c.cluster_id = o.cluster_id
WHERE s.chain_id = 85 AND o.awb ILIKE '%scheduled%'
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY o.last_updated DESC) = 1
