-- The performance board of the city KVR on 2025-03-17.
-- The CASE lists of codes give the labels that dashboards show.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), today AS (
    SELECT * FROM current_orders WHERE scheduled_time::DATE = DATE '2025-03-17'
), workloads AS (
    SELECT rider_id, count(*) AS orders, count(*) FILTER (order_status IN (302, 403, 503)) AS dropped
    FROM today
    GROUP BY rider_id
), productivity AS (
    SELECT cluster_id, count(*) AS cluster_orders, count(DISTINCT rider_id) AS cluster_riders
    FROM today JOIN sellers USING (seller_id)
    WHERE order_status IN (0, 1, 2, 3, 4, 5, 6, 8) AND order_source != 9 AND chain_id != 85
      AND outlet_name NOT ILIKE '%reverse%'
    GROUP BY cluster_id
), attendance AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date = DATE '2025-03-17'
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY attendance_id DESC) = 1
), last_pings AS (
    SELECT * FROM rider_locations
    WHERE update_timestamp::DATE = DATE '2025-03-17'
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY location_id DESC) = 1
)
SELECT r.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name,
       r.profile.rider_role AS rider_role, r.date_of_join,
       CASE r.profile.shift_type
           WHEN 0 THEN '4_hour_shift' WHEN 1 THEN '9_hour_shift' WHEN 2 THEN '11_hour_shift' WHEN 3 THEN 'Break_shift'
       END AS shift_type_str,
       r.allotted_phone, r.cluster_id, c.cluster_name, c.area_lead, c.city,
       nullif(c.latitude, 'NaN'::DOUBLE) AS cluster_latitude, nullif(c.longitude, 'NaN'::DOUBLE) AS cluster_longitude,
       coalesce(w.orders, 0) AS order_count, coalesce(w.dropped, 0) AS cancelled_orders,
       CASE
           WHEN w.orders IS NULL THEN 'no_orders'
           WHEN upper(rider_role) = 'FT' THEN if(w.orders >= 8, 'performing', 'low_performing')
           WHEN upper(rider_role) = 'PRT' THEN if(w.orders >= 4, 'performing', 'low_performing')
           ELSE 'no_orders'
       END AS performance,
       if(EXISTS (FROM rider_sessions d
                  WHERE d.rider_id = r.rider_id AND d.in_time::DATE = DATE '2025-03-17' AND d.out_time IS NULL),
          'Session_ON', 'Session_OFF') AS session_state,
       CASE WHEN a.attendance_id IS NOT NULL THEN
           coalesce(CASE attendance_status
                        WHEN -1 THEN 'Not Marked' WHEN 0 THEN 'Present' WHEN 1 THEN 'LWA' WHEN 2 THEN 'LWOA'
                        WHEN 3 THEN 'sick leave with approval' WHEN 4 THEN 'sick leave without approval'
                        WHEN 5 THEN 'Weekly off'
                    END, '-')
       END AS attendance_str,
       nullif(a.total_working_hours, 'NaN'::DOUBLE) AS total_working_hours,
       nullif(p.latitude, 'NaN'::DOUBLE) AS ping_latitude, nullif(p.longitude, 'NaN'::DOUBLE) AS ping_longitude,
       CASE WHEN isfinite(p.latitude + p.longitude + c.latitude + c.longitude) THEN
           2 * 6367000 * asin(sqrt(least(1, abs(
               sin(radians(c.latitude - p.latitude) / 2) ^ 2
               + cos(radians(p.latitude)) * cos(radians(c.latitude))
               * sin(radians(c.longitude - p.longitude) / 2) ^ 2
           ))))
       END AS distance_m,
       cluster_orders, cluster_riders, floor(10 * cluster_orders / nullif(cluster_riders, 0) + 0.5) / 10 AS cluster_avg
FROM riders r
JOIN service_clusters c ON c.cluster_id = r.cluster_id
LEFT JOIN workloads w ON w.rider_id = r.rider_id
LEFT JOIN attendance a ON a.rider_id = r.rider_id
LEFT JOIN last_pings p ON p.rider_id = r.rider_id
LEFT JOIN productivity y ON y.cluster_id = r.cluster_id
WHERE r.rider_status = 1 AND r.profile.first_name NOT ILIKE '%dummy%' AND upper(c.city) = 'KVR'
  AND NOT regexp_matches(c.cluster_name, '(?i)test|hub')
