-- Three or more working days in a row below the target.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), working_days AS (
    SELECT rider_id, attendance_date,
           CASE upper(r.profile.rider_role) WHEN 'FT' THEN 8 WHEN 'PRT' THEN 4 END AS target,
           (SELECT count(*) FROM current_orders o
            WHERE o.rider_id = a.rider_id AND o.scheduled_time::DATE = a.attendance_date) AS done,
           row_number() OVER (PARTITION BY rider_id ORDER BY attendance_date DESC) AS days_back
    FROM rider_days a JOIN riders r USING (rider_id)
    WHERE attendance_status = 0
), short AS (
    SELECT *, days_back - row_number() OVER (PARTITION BY rider_id ORDER BY days_back) AS streak
    FROM working_days
    WHERE done < target
)
SELECT rider_id, min(attendance_date) AS first_date, max(attendance_date) AS last_date, count(*) AS short_days,
       sum(done)::BIGINT AS order_count, streak = 0 AS ongoing
FROM short
GROUP BY rider_id, streak
HAVING count(*) >= 3
