-- The alerts raised by all pings.
WITH pings AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
)
SELECT DISTINCT rider_id, update_timestamp, p.latitude, p.longitude, cluster_id, cluster_name, area_lead,
       2 * 6367000 * asin(sqrt(least(1, abs(
           sin(radians(c.latitude - p.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(c.latitude))
           * sin(radians(c.longitude - p.longitude) / 2) ^ 2
       )))) AS distance_m
FROM pings p JOIN riders USING (rider_id) JOIN service_clusters c USING (cluster_id)
WHERE rider_status = 1 AND distance_m > 5000
  AND abs(c.latitude) <= 90 AND c.latitude NOT IN (0, 28.47) AND abs(c.longitude) <= 180
