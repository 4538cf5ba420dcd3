-- Every rider's last usable position after all pings.
WITH pings AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
)
SELECT rider_id, location_id, update_timestamp, latitude, longitude, count(*) OVER (PARTITION BY rider_id) AS pings,
       update_timestamp < TIMESTAMP '2025-03-17 13:45:00' AS silent
FROM pings
WHERE update_timestamp <= TIMESTAMP '2025-03-17 14:00:00'
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, location_id DESC) = 1
