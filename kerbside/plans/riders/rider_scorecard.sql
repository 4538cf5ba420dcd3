-- One line per active rider, ranked within the cluster.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), current_requests AS (
    SELECT * FROM delivery_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_updated DESC) = 1
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), complained AS (
    SELECT * FROM current_orders WHERE issue BETWEEN 1 AND 10
), cards AS (
    SELECT rider_id, cluster_id,
           (SELECT count(*) FROM current_orders WHERE rider_id = r.rider_id) AS order_count,
           (SELECT count(*) FROM current_orders WHERE rider_id = r.rider_id AND order_status = 5) AS deliveries,
           (SELECT count(*) FROM complained WHERE rider_id = r.rider_id) AS complaints,
           (SELECT issue FROM complained WHERE rider_id = r.rider_id
            GROUP BY issue ORDER BY count(*) DESC, issue LIMIT 1) AS top_issue,
           (SELECT max(scheduled_time) FROM complained WHERE rider_id = r.rider_id) AS last_complaint,
           (SELECT count(*) FROM current_requests WHERE rider_id = r.rider_id) AS parcels,
           (SELECT count(*) FROM tickets WHERE rider_id = r.rider_id AND closed_date IS NULL) AS open_tickets,
           (SELECT count(*) FROM rider_days WHERE rider_id = r.rider_id AND attendance_status = 0) AS present_days
    FROM riders r
    WHERE rider_status = 1
)
SELECT *, deliveries / nullif(present_days, 0) AS deliveries_per_day,
       CASE WHEN cluster_id IS NOT NULL AND present_days > 0 THEN
           rank() OVER (PARTITION BY cluster_id ORDER BY deliveries_per_day DESC NULLS LAST)
       END AS cluster_rank
FROM cards
