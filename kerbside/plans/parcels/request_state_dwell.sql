-- How long parcels stay in each state, per hub.
WITH current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), scans AS (
    SELECT * FROM request_state_log WHERE request_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
), stay_starts AS (
    SELECT * FROM scans
    QUALIFY new_state IS DISTINCT FROM lag(new_state) OVER (PARTITION BY request_id ORDER BY action_time, log_id)
), stays AS (
    SELECT *, lead(action_time) OVER (PARTITION BY request_id ORDER BY action_time, log_id) AS left_at,
           (epoch_us(left_at) - epoch_us(action_time)) / 3600e6 AS hours
    FROM stay_starts
)
SELECT hub_id, new_state, count(hours) AS finished, avg(hours) AS mean_hours, max(hours) AS max_hours,
       count(*) - count(hours) AS unfinished,
       count(*) FILTER (hours IS NULL AND action_time < TIMESTAMP '2025-03-15 14:00:00'
                        AND new_state NOT IN (4, 6, 8, 16)) AS stuck
FROM stays JOIN current_requests USING (request_id)
WHERE hub_id IS NOT NULL
GROUP BY hub_id, new_state
