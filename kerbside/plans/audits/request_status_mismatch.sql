-- Parcels whose request and log disagree.
WITH current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), scans AS (
    SELECT * FROM request_state_log WHERE request_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
), last_scans AS (
    SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY action_time DESC, log_id DESC) = 1
)
SELECT request_id,
       CASE WHEN log_id IS NULL THEN 'no_log' WHEN last_updated IS NULL THEN 'no_request' ELSE 'differs' END AS finding,
       request_status, last_updated, new_state AS log_state, action_time AS log_time
FROM current_requests FULL JOIN last_scans USING (request_id)
WHERE (request_status = new_state) IS NOT TRUE
