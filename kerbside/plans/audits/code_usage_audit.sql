-- Every code in use, with its label and its share of the records.
-- The CASE lists of codes give the labels that dashboards show.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), codes(code_column, code, label) AS (
    SELECT 'order_status', order_status,
           CASE order_status
               WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received' WHEN 3 THEN 'Accepted'
               WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer'
               WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay'
               WHEN 112 THEN 'Customer uncontactable' WHEN 113 THEN 'Order not accepted by customer'
               WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
               WHEN 503 THEN 'Rider Rejected Order'
           END
    FROM current_orders
    UNION ALL
    SELECT 'order_source', order_source,
           CASE order_source
               WHEN 0 THEN 'seller' WHEN 1 THEN 'manager_new' WHEN 2 THEN 'manager_old' WHEN 3 THEN 'bulk_upload'
               WHEN 4 THEN 'API' WHEN 5 THEN 'OneClick' WHEN 6 THEN 'RequestRider' WHEN 7 THEN 'PickupDrop'
               WHEN 8 THEN 'PickupDropApis' WHEN 9 THEN 'ecom' WHEN 10 THEN 'Scheduled_later'
           END
    FROM current_orders
    UNION ALL
    SELECT 'payment_mode', payment_mode,
           CASE payment_mode WHEN 0 THEN 'Online' WHEN 1 THEN 'Cash' WHEN 2 THEN 'Card' END
    FROM current_orders
    UNION ALL
    SELECT 'issue', issue,
           CASE issue
               WHEN 0 THEN '-' WHEN 1 THEN 'Rider_not_reachable' WHEN 2 THEN 'Rider_delayed'
               WHEN 3 THEN 'Rider_not_groomed_properly' WHEN 4 THEN 'Rider_not_carrying_float_money'
               WHEN 5 THEN 'Rider_Misbehaved' WHEN 6 THEN 'Delivery_delayed_by_rider' WHEN 7 THEN 'Rider_not_reached'
               WHEN 8 THEN 'Not_delivered' WHEN 9 THEN 'Rider_not_assigned' WHEN 10 THEN 'Rider_not_carrying_bag'
           END
    FROM current_orders
    UNION ALL
    SELECT 'cancel_reason', cancel_reason,
           CASE cancel_reason
               WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer'
               WHEN 1 THEN 'No Rider Assigned' WHEN 2 THEN 'Rider late for pickup' WHEN 3 THEN 'Double Order Punched'
               WHEN 4 THEN 'Other Reasons'
           END
    FROM current_orders
    UNION ALL
    SELECT 'request_status', request_status,
           CASE request_status
               WHEN 0 THEN 'NEW' WHEN 1 THEN 'TO_BE_ASSIGNED' WHEN 2 THEN 'ASSIGNED' WHEN 3 THEN 'OUT_FOR_DELIVERY'
               WHEN 4 THEN 'DELIVERED' WHEN 5 THEN 'TO_BE_RETURNED' WHEN 6 THEN 'CLOSED'
               WHEN 7 THEN 'ASSIGNED_TO_CLUSTER' WHEN 8 THEN 'LOST' WHEN 9 THEN 'RECEIVED_AT_DC'
               WHEN 10 THEN 'SCHEDULED' WHEN 11 THEN 'CID' WHEN 12 THEN 'CANCELLED' WHEN 13 THEN 'NOT_CONTACTABLE'
               WHEN 14 THEN 'NOT_ATTEMPTED' WHEN 15 THEN 'RECEIVED_AT_HUB' WHEN 16 THEN 'RETURNED_TO_CLIENT'
               WHEN 17 THEN 'RTO' WHEN 18 THEN 'RTD' WHEN 19 THEN 'NDR_DEL'
           END
    FROM current_requests
    UNION ALL
    SELECT 'request_source', request_source, CASE request_source
                                                 WHEN 0 THEN 'ecom' WHEN 1 THEN 'API'
                                             END
    FROM current_requests
    UNION ALL
    SELECT 'ticket_status', ticket_status,
           CASE ticket_status
               WHEN 1 THEN 'Pending' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Revoked' WHEN 4 THEN 'SuperRevoked'
           END
    FROM tickets
    UNION ALL
    SELECT 'type_ticket', type_ticket,
           CASE type_ticket WHEN 1 THEN 'Rider' WHEN 2 THEN 'Seller' END
    FROM tickets
    UNION ALL
    SELECT 'flag', flag,
           CASE flag WHEN 1 THEN 'Unresolved' WHEN 2 THEN 'Resolved' WHEN 3 THEN 'Closed' END
    FROM tickets
    UNION ALL
    SELECT 'expired', expired, CASE expired WHEN 1 THEN 'yes' WHEN 2 THEN 'No' END FROM tickets
    UNION ALL
    SELECT 'attendance_status', attendance_status,
           CASE attendance_status
               WHEN -1 THEN 'Not Marked' WHEN 0 THEN 'Present' WHEN 1 THEN 'LWA' WHEN 2 THEN 'LWOA'
               WHEN 3 THEN 'sick leave with approval' WHEN 4 THEN 'sick leave without approval' WHEN 5 THEN 'Weekly off'
           END
    FROM rider_attendance
)
SELECT code_column, code, label, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY code_column) AS share
FROM codes
GROUP BY code_column, code, label
QUALIFY code IS NOT NULL
