-- Every parcel's timeline after the whole state log.
WITH scans AS (
    SELECT * FROM request_state_log WHERE request_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
)
SELECT request_id, first(new_state ORDER BY action_time DESC, log_id DESC) AS current_state, count(*) AS log_rows,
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
FROM scans
GROUP BY request_id
