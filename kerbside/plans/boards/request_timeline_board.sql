-- The parcel board after all requests and scans.
-- The CASE lists of codes give the labels that dashboards show.
WITH timelines AS (
    SELECT request_id,
           max(action_time) FILTER (new_state = 0) AS new_at,
           max(action_time) FILTER (new_state = 1) AS to_be_assigned_at,
           max(action_time) FILTER (new_state = 2) AS assigned_at,
           max(action_time) FILTER (new_state = 3) AS out_for_delivery_at,
           max(action_time) FILTER (new_state = 4) AS delivered_at,
           max(action_time) FILTER (new_state = 5) AS to_be_returned_at,
           max(action_time) FILTER (new_state = 6) AS closed_at,
           max(action_time) FILTER (new_state = 7) AS assigned_to_cluster_at,
           max(action_time) FILTER (new_state = 8) AS lost_at,
           max(action_time) FILTER (new_state = 9) AS received_at_dc_at,
           max(action_time) FILTER (new_state = 10) AS scheduled_at,
           max(action_time) FILTER (new_state = 11) AS cid_at,
           max(action_time) FILTER (new_state = 12) AS cancelled_at,
           max(action_time) FILTER (new_state = 13) AS not_contactable_at,
           max(action_time) FILTER (new_state = 14) AS not_attempted_at,
           max(action_time) FILTER (new_state = 15) AS received_at_hub_at,
           max(action_time) FILTER (new_state = 16) AS returned_to_client_at,
           max(action_time) FILTER (new_state = 17) AS rto_at,
           max(action_time) FILTER (new_state = 18) AS rtd_at,
           max(action_time) FILTER (new_state = 19) AS ndr_del_at
    FROM request_state_log
    GROUP BY request_id
)
SELECT q.request_id, client_order_id, awb_number, customer_city, customer_state, q.cluster_id, order_date,
       scheduled_date, request_status,
       CASE request_status
           WHEN 0 THEN 'NEW' WHEN 1 THEN 'TO_BE_ASSIGNED' WHEN 2 THEN 'ASSIGNED' WHEN 3 THEN 'OUT_FOR_DELIVERY'
           WHEN 4 THEN 'DELIVERED' WHEN 5 THEN 'TO_BE_RETURNED' WHEN 6 THEN 'CLOSED' WHEN 7 THEN 'ASSIGNED_TO_CLUSTER'
           WHEN 8 THEN 'LOST' WHEN 9 THEN 'RECEIVED_AT_DC' WHEN 10 THEN 'SCHEDULED' WHEN 11 THEN 'CID'
           WHEN 12 THEN 'CANCELLED' WHEN 13 THEN 'NOT_CONTACTABLE' WHEN 14 THEN 'NOT_ATTEMPTED'
           WHEN 15 THEN 'RECEIVED_AT_HUB' WHEN 16 THEN 'RETURNED_TO_CLIENT' WHEN 17 THEN 'RTO' WHEN 18 THEN 'RTD'
           WHEN 19 THEN 'NDR_DEL'
       END AS request_status_str,
       request_source,
       CASE request_source WHEN 0 THEN 'ecom' WHEN 1 THEN 'API' END AS request_source_str,
       creation_date, last_updated, client_id, dispatch_center_id, q.rider_id, runsheet_id,
       hub.cluster_name AS hub_name, centre.cluster_name AS dispatch_center_name, t.* EXCLUDE (request_id)
FROM delivery_requests q
JOIN service_clusters hub ON hub.cluster_id = q.hub_id
JOIN service_clusters centre ON centre.cluster_id = q.dispatch_center_id
JOIN riders r ON r.rider_id = q.rider_id
LEFT JOIN timelines t ON t.request_id = q.request_id
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY last_updated DESC) = 1
