-- The order-fact board after the whole order feed.
-- The CASE lists of codes give the labels that dashboards show.
WITH last_pings AS (
    SELECT * FROM rider_locations
    WHERE update_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, location_id DESC) = 1
)
SELECT o.order_id, TIMESTAMP '2025-03-17 14:00:00' AS curr_time, last_updated, scheduled_time::DATE AS order_date,
       order_time, scheduled_time, allot_time, accept_time, trip.arrival_time AS arrival_time, pickup_time,
       delivered_time, order_status, payment_mode, issue, cancel_reason, order_source,
       CASE order_status
           WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received' WHEN 3 THEN 'Accepted'
           WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer' WHEN 7 THEN 'Undelivered'
           WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay' WHEN 112 THEN 'Customer uncontactable'
           WHEN 113 THEN 'Order not accepted by customer' WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order'
           WHEN 404 THEN 'No Rider Found' WHEN 503 THEN 'Rider Rejected Order'
       END AS order_status_str,
       CASE payment_mode WHEN 0 THEN 'Online' WHEN 1 THEN 'Cash' WHEN 2 THEN 'Card' END AS payment_mode_str,
       CASE issue
           WHEN 0 THEN '-' WHEN 1 THEN 'Rider_not_reachable' WHEN 2 THEN 'Rider_delayed'
           WHEN 3 THEN 'Rider_not_groomed_properly' WHEN 4 THEN 'Rider_not_carrying_float_money'
           WHEN 5 THEN 'Rider_Misbehaved' WHEN 6 THEN 'Delivery_delayed_by_rider' WHEN 7 THEN 'Rider_not_reached'
           WHEN 8 THEN 'Not_delivered' WHEN 9 THEN 'Rider_not_assigned' WHEN 10 THEN 'Rider_not_carrying_bag'
       END AS issue_str,
       CASE cancel_reason
           WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer' WHEN 1 THEN 'No Rider Assigned'
           WHEN 2 THEN 'Rider late for pickup' WHEN 3 THEN 'Double Order Punched' WHEN 4 THEN 'Other Reasons'
       END AS cancel_reason_str,
       CASE order_source
           WHEN 0 THEN 'seller' WHEN 1 THEN 'manager_new' WHEN 2 THEN 'manager_old' WHEN 3 THEN 'bulk_upload'
           WHEN 4 THEN 'API' WHEN 5 THEN 'OneClick' WHEN 6 THEN 'RequestRider' WHEN 7 THEN 'PickupDrop'
           WHEN 8 THEN 'PickupDropApis' WHEN 9 THEN 'ecom' WHEN 10 THEN 'Scheduled_later'
       END AS order_source_str,
       amount, locality, coid, accepted_flag, pickup_flag, delivered_flag, o.cluster_id, c.cluster_name, c.city,
       o.seller_id, s.chain_id, s.city_id, s.outlet_name, s.chain_name, s.category, s.seller_status, s.outlet_status,
       CASE seller_status WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END AS seller_status_str,
       CASE outlet_status
           WHEN 0 THEN 'pending' WHEN 1 THEN 'approved' WHEN 2 THEN 'rejected'
       END AS outlet_status_str,
       o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone,
       r.rider_status, r.rider_state,
       CASE rider_status WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END AS rider_status_str,
       CASE rider_state
           WHEN 0 THEN 'returning free' WHEN 1 THEN 'received message' WHEN 2 THEN 'out for pickup'
           WHEN 3 THEN 'out for delivery'
       END AS rider_state_str,
       trip.acceptance_lat || ',' || trip.acceptance_lng AS acceptance_location,
       trip.arrival_lat || ',' || trip.arrival_lng AS arrival_location,
       trip.pickup_lat || ',' || trip.pickup_lng AS pickup_location,
       trip.delivered_lat || ',' || trip.delivered_lng AS delivered_location,
       invoice.final_charge AS final_charge, nullif(invoice.distance, 'NaN'::DOUBLE) AS invoice_distance,
       p.update_timestamp AS ping_time,
       nullif(p.latitude, 'NaN'::DOUBLE) AS rider_latitude, nullif(p.longitude, 'NaN'::DOUBLE) AS rider_longitude
FROM delivery_orders o
JOIN riders r ON r.rider_id = o.rider_id
JOIN service_clusters c ON c.cluster_id = o.cluster_id
LEFT JOIN sellers s ON s.seller_id = o.seller_id
LEFT JOIN last_pings p ON p.rider_id = o.rider_id AND p.update_timestamp >= TIMESTAMP '2025-03-17 13:45:00'
WHERE c.cluster_name NOT ILIKE '%test%'
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY last_updated DESC) = 1
