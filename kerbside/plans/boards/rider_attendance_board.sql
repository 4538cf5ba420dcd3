-- The attendance board over all days.
-- The CASE lists of codes give the labels that dashboards show.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), last_sessions AS (
    SELECT * FROM rider_sessions
    QUALIFY row_number() OVER (PARTITION BY rider_id, in_time::DATE ORDER BY in_time DESC, session_id DESC) = 1
), issues AS (
    SELECT rider_id, scheduled_time::DATE AS issue_date, histogram(issue) AS counts FROM current_orders GROUP BY ALL
)
SELECT a.rider_id, attendance_date, TIMESTAMP '2025-03-17 14:00:00' AS curr_time,
       c.operational_city, c.city, c.cluster_name,
       r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone, r.app_version,
       expected_intime, actual_intime, in_time, expected_outtime, actual_outtime, out_time, timestamp_updated,
       geofence_flag,
       coalesce(CASE attendance_status
                    WHEN -1 THEN 'Not Marked' WHEN 0 THEN 'Present' WHEN 1 THEN 'LWA' WHEN 2 THEN 'LWOA'
                    WHEN 3 THEN 'sick leave with approval' WHEN 4 THEN 'sick leave without approval'
                    WHEN 5 THEN 'Weekly off'
                END, 'Not Marked') AS attendance_str,
       CASE
           WHEN in_time <= expected_intime - INTERVAL 15 MINUTE THEN 'Early Intime'
           WHEN in_time >= expected_intime + INTERVAL 15 MINUTE THEN 'Late Intime'
           ELSE ''
       END AS intime_adherence,
       CASE
           WHEN out_time <= expected_outtime - INTERVAL 15 MINUTE THEN 'Early outtime'
           WHEN out_time >= expected_outtime + INTERVAL 15 MINUTE THEN 'Late outtime'
           ELSE ''
       END AS outtime_adherence,
       if(in_time IS NULL AND curr_time > expected_intime + INTERVAL 15 SECOND, 'Not marked yet', '')
           AS intime_not_marked,
       if(out_time IS NULL AND curr_time > expected_outtime + INTERVAL 15 SECOND, 'Not marked yet', '')
           AS outtime_not_marked,
       counts[0]::BIGINT AS issue_0_count, if(counts[0] > 0, issue_date, NULL) AS issue_0_time,
       counts[1]::BIGINT AS issue_1_count, if(counts[1] > 0, issue_date, NULL) AS issue_1_time,
       counts[2]::BIGINT AS issue_2_count, if(counts[2] > 0, issue_date, NULL) AS issue_2_time,
       counts[3]::BIGINT AS issue_3_count, if(counts[3] > 0, issue_date, NULL) AS issue_3_time,
       counts[4]::BIGINT AS issue_4_count, if(counts[4] > 0, issue_date, NULL) AS issue_4_time,
       counts[5]::BIGINT AS issue_5_count, if(counts[5] > 0, issue_date, NULL) AS issue_5_time,
       counts[6]::BIGINT AS issue_6_count, if(counts[6] > 0, issue_date, NULL) AS issue_6_time,
       counts[7]::BIGINT AS issue_7_count, if(counts[7] > 0, issue_date, NULL) AS issue_7_time,
       counts[8]::BIGINT AS issue_8_count, if(counts[8] > 0, issue_date, NULL) AS issue_8_time,
       counts[9]::BIGINT AS issue_9_count, if(counts[9] > 0, issue_date, NULL) AS issue_9_time,
       counts[10]::BIGINT AS issue_10_count, if(counts[10] > 0, issue_date, NULL) AS issue_10_time
FROM rider_days a
JOIN riders r ON r.rider_id = a.rider_id
JOIN service_clusters c ON c.cluster_id = r.cluster_id
LEFT JOIN last_sessions d ON d.rider_id = a.rider_id AND d.in_time::DATE = attendance_date
LEFT JOIN issues i ON i.rider_id = a.rider_id AND i.issue_date = attendance_date
WHERE r.rider_status = 1 AND r.profile.first_name NOT ILIKE '%dummy%'
  AND c.cluster_id NOT IN (1, 19) AND c.cluster_name NOT ILIKE '%hub%'
