-- Every rider's band on each day with orders or attendance.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), workloads AS (
    SELECT rider_id, scheduled_time::DATE AS attendance_date,
           count(*) AS orders, count(*) FILTER (order_status IN (302, 403, 503)) AS dropped
    FROM current_orders
    WHERE scheduled_time IS NOT NULL
    GROUP BY ALL
)
SELECT rider_id, attendance_date AS work_date, cluster_id,
       coalesce(w.orders, 0) AS order_count, coalesce(dropped, 0) AS cancelled_orders,
       CASE
           WHEN order_count = 0 THEN 'no_orders'
           WHEN upper(profile.rider_role) = 'FT' THEN if(order_count >= 8, 'performing', 'low_performing')
           WHEN upper(profile.rider_role) = 'PRT' THEN if(order_count >= 4, 'performing', 'low_performing')
           ELSE 'no_orders'
       END AS performance,
       attendance_status
FROM workloads w FULL JOIN rider_days USING (rider_id, attendance_date) JOIN riders USING (rider_id)
