-- The map of every rider's last known position.
WITH last_pings AS (
    SELECT rider_id, update_timestamp,
           nullif(latitude, 'NaN'::DOUBLE) AS latitude, nullif(longitude, 'NaN'::DOUBLE) AS longitude
    FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, location_id DESC) = 1
), duty AS (
    SELECT rider_id, max(in_time) AS last_in, max(out_time) AS last_out,
           first(out_time IS NULL ORDER BY in_time DESC NULLS LAST, session_id DESC)::INTEGER AS session_open
    FROM rider_sessions
    GROUP BY rider_id
), details AS (
    SELECT r.rider_id, c.cluster_id, c.cluster_name, c.city, c.city_id,
           r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone, r.rider_status,
           r.app_version, last_in AS in_time, last_out AS out_time, session_open
    FROM riders r
    JOIN service_clusters c ON c.cluster_id = r.cluster_id
    JOIN duty ON duty.rider_id = r.rider_id
    WHERE r.profile IS NOT NULL AND last_in IS NOT NULL
)
SELECT p.rider_id, TIMESTAMP '2025-03-17 14:00:00' AS curr_time, update_timestamp, latitude, longitude,
       latitude || ',' || longitude AS rider_location, details.* EXCLUDE (rider_id)
FROM last_pings p
LEFT JOIN details ON details.rider_id = p.rider_id
