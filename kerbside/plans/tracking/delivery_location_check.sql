-- Every delivery against the rider's last ping before it.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), pings AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
)
SELECT o.order_id, o.rider_id, p.location_id, p.update_timestamp AS ping_time,
       CASE WHEN p.location_id IS NOT NULL
                 AND abs(o.latitude) <= 90 AND o.latitude NOT IN (0, 28.47) AND abs(o.longitude) <= 180 THEN
           2 * 6367000 * asin(sqrt(least(1, abs(
               sin(radians(o.latitude - p.latitude) / 2) ^ 2
               + cos(radians(p.latitude)) * cos(radians(o.latitude))
               * sin(radians(o.longitude - p.longitude) / 2) ^ 2
           ))))
       END AS distance_m,
       CASE
           WHEN p.location_id IS NULL THEN 'no_ping' WHEN distance_m IS NULL THEN 'no_address'
           WHEN distance_m > 1000 THEN 'far' ELSE 'near'
       END AS verdict
FROM current_orders o
LEFT JOIN pings p
    ON p.rider_id = o.rider_id AND p.update_timestamp BETWEEN delivered_time - INTERVAL 15 MINUTE AND delivered_time
WHERE order_status = 5 AND o.rider_id IS NOT NULL AND delivered_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.update_timestamp DESC, p.location_id DESC) = 1
