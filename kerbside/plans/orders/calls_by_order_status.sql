-- Calls by who was phoned and by the order's status at the time.
-- The CASE lists of codes give the labels that dashboards show.
WITH matched AS (
    SELECT k.*, o.last_updated, o.order_status, lower(rtrim(call_to, ' ')) AS party
    FROM order_calls k LEFT JOIN delivery_orders o ON o.order_id = k.order_id AND o.last_updated <= k.created
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY o.last_updated DESC) = 1
)
SELECT coalesce(CASE order_status
                    WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received'
                    WHEN 3 THEN 'Accepted' WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered'
                    WHEN 6 THEN 'Rejected By Customer' WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived'
                    WHEN 111 THEN 'Customer initiated delay' WHEN 112 THEN 'Customer uncontactable'
                    WHEN 113 THEN 'Order not accepted by customer' WHEN 302 THEN 'Cancelled'
                    WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
                    WHEN 503 THEN 'Rider Rejected Order'
                END, if(last_updated IS NULL, 'unmatched', 'unknown')) AS status_then,
       if(party IN ('rider', 'seller', 'customer'), party, 'other') AS callee,
       count(*) AS calls, count(DISTINCT order_id) AS order_count
FROM matched
GROUP BY status_then, callee
