-- The bands of the riders who were present, per area lead and day.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), working_days AS (
    SELECT area_lead, attendance_date,
           CASE upper(r.profile.rider_role) WHEN 'FT' THEN 8 WHEN 'PRT' THEN 4 END AS target,
           (SELECT count(*) FROM current_orders o
            WHERE o.rider_id = a.rider_id AND o.scheduled_time::DATE = a.attendance_date) AS done
    FROM rider_days a JOIN riders r USING (rider_id) JOIN service_clusters USING (cluster_id)
    WHERE attendance_status = 0 AND area_lead IS NOT NULL
)
SELECT area_lead, attendance_date, count(*) AS present_riders, sum(done)::BIGINT AS order_count,
       count(*) FILTER (done >= target) AS performing, count(*) FILTER (done > 0 AND done < target) AS low_performing,
       present_riders - performing - low_performing AS no_orders
FROM working_days
GROUP BY area_lead, attendance_date
