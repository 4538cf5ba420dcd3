-- What became of the parcels that went out, per client and hub.
WITH current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), scans AS (
    SELECT * FROM request_state_log WHERE request_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
), marked AS (
    SELECT *, min(action_time) FILTER (new_state = 4) OVER (PARTITION BY request_id) AS delivered_at FROM scans
), outcomes AS (
    SELECT request_id, count(DISTINCT action_time) FILTER (new_state = 3) AS tries,
           count(DISTINCT action_time) FILTER (new_state = 3 AND action_time <= delivered_at) AS tries_needed,
           list(new_state) AS states
    FROM marked
    GROUP BY request_id
)
SELECT client_id, hub_id, count(*) AS parcels, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (4 IN states) AS delivered, count(*) FILTER (tries_needed = 1) AS first_time,
       count(*) FILTER (16 IN states) AS returned, count(*) FILTER (8 IN states) AS lost,
       first_time / parcels AS first_time_rate
FROM outcomes JOIN current_requests USING (request_id)
WHERE client_id IS NOT NULL AND hub_id IS NOT NULL AND tries > 0
GROUP BY client_id, hub_id
