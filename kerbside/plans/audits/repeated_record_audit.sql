-- Records that repeat an earlier one under a new id.
WITH current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), scans AS (
    SELECT * FROM request_state_log WHERE request_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
), records(source_table, record_id, original_id) AS (
    SELECT 'tickets', ticket_id,
           min(ticket_id) OVER (PARTITION BY date_raised, rider_id, seller_id, category_id, amount)
    FROM tickets WHERE date_raised IS NOT NULL
    UNION ALL
    SELECT 'order_calls', call_id, min(call_id) OVER (PARTITION BY order_id, created, lower(rtrim(call_to, ' ')))
    FROM order_calls WHERE order_id IS NOT NULL AND created IS NOT NULL
    UNION ALL
    SELECT 'request_state_log', log_id, min(log_id) OVER (PARTITION BY request_id, new_state, action_time) FROM scans
    UNION ALL
    SELECT 'delivery_requests', request_id, min(request_id) OVER (PARTITION BY awb_number)
    FROM current_requests WHERE awb_number != ''
)
SELECT * FROM records WHERE record_id > original_id
