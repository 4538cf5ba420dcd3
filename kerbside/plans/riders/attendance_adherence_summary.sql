-- Presence and punctuality per cluster and week.
WITH rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), starts AS (
    SELECT *, in_time::DATE AS attendance_date
    FROM rider_sessions
    QUALIFY row_number() OVER (PARTITION BY rider_id, in_time::DATE ORDER BY in_time, session_id) = 1
)
SELECT cluster_id, date_trunc('week', attendance_date)::DATE AS week_start, count(*) AS rider_days,
       count(*) FILTER (attendance_status = 0) AS present,
       count(*) FILTER (attendance_status IN (1, 3, 5)) AS approved_off,
       count(*) FILTER (attendance_status IN (2, 4)) AS unapproved_off,
       count(*) - present - approved_off - unapproved_off AS not_marked,
       count(*) FILTER (attendance_status = 0 AND in_time >= expected_intime + INTERVAL 15 MINUTE) AS late_starts,
       count(*) FILTER (attendance_status = 0 AND in_time <= expected_intime - INTERVAL 15 MINUTE) AS early_starts,
       count(*) FILTER (attendance_status = 0 AND geofence_flag = 0) AS outside_geofence,
       count(*) FILTER (attendance_status = 0 AND session_id IS NULL) AS no_session
FROM rider_days JOIN riders USING (rider_id) LEFT JOIN starts USING (rider_id, attendance_date)
WHERE cluster_id IS NOT NULL
GROUP BY cluster_id, week_start
