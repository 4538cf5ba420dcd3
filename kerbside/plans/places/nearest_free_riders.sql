-- The three nearest free riders to each waiting order, by measuring all pairs.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), pings AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
), free_riders AS (
    SELECT pings.* FROM pings JOIN riders USING (rider_id)
    WHERE rider_status = 1 AND rider_state = 0
      AND update_timestamp BETWEEN TIMESTAMP '2025-03-17 13:45:00' AND TIMESTAMP '2025-03-17 14:00:00'
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, location_id DESC) = 1
), waiting AS (
    SELECT order_id, address.latitude AS lat, address.longitude AS lng
    FROM current_orders JOIN sellers USING (seller_id)
    WHERE order_status IN (0, 403, 404, 503) AND scheduled_time::DATE = DATE '2025-03-17'
      AND abs(lat) <= 90 AND lat NOT IN (0, 28.47) AND abs(lng) <= 180
), pairs AS (
    SELECT order_id, rider_id, update_timestamp AS ping_time,
           2 * 6367000 * asin(sqrt(least(1, abs(
               sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude))
               * sin(radians(longitude - lng) / 2) ^ 2
           )))) AS distance_m
    FROM waiting, free_riders
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY distance_m, rider_id)::INTEGER AS place,
       rider_id, ping_time, distance_m
FROM pairs
WHERE distance_m <= 3000
QUALIFY place <= 3
