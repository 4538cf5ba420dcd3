-- Each invoiced delivery's billed distance beside the length of its tracked path.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), fixes AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY rider_id, update_timestamp ORDER BY location_id DESC) = 1
), trips AS (
    SELECT order_id, rider_id, pickup_time, delivered_time, invoice.distance AS billed_km,
           nullif(regexp_extract(trip.pickup_lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS pickup_lat,
           nullif(regexp_extract(trip.pickup_lng, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS pickup_lng,
           nullif(regexp_extract(trip.delivered_lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lat,
           nullif(regexp_extract(trip.delivered_lng, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lng
    FROM current_orders
    WHERE order_status = 5 AND rider_id IS NOT NULL AND pickup_time < delivered_time AND isfinite(billed_km)
      AND abs(pickup_lat) <= 90 AND pickup_lat NOT IN (0, 28.47) AND abs(pickup_lng) <= 180
      AND abs(drop_lat) <= 90 AND drop_lat NOT IN (0, 28.47) AND abs(drop_lng) <= 180
), points(order_id, moment, lat, lng) AS (
    SELECT order_id, pickup_time, pickup_lat, pickup_lng FROM trips
    UNION ALL
    SELECT order_id, delivered_time, drop_lat, drop_lng FROM trips
    UNION ALL
    SELECT order_id, update_timestamp, latitude, longitude
    FROM trips JOIN fixes USING (rider_id)
    WHERE update_timestamp > pickup_time AND update_timestamp < delivered_time
), hops AS (
    SELECT *, lag(lat) OVER trip AS from_lat, lag(lng) OVER trip AS from_lng
    FROM points
    WINDOW trip AS (PARTITION BY order_id ORDER BY moment)
    QUALIFY from_lat IS NOT NULL
)
SELECT order_id, rider_id, count(*) - 1 AS fixes,
       sum(2 * 6367 * asin(sqrt(least(1, abs(
               sin(radians(lat - from_lat) / 2) ^ 2
               + cos(radians(from_lat)) * cos(radians(lat))
               * sin(radians(lng - from_lng) / 2) ^ 2
           ))))) AS tracked_km,
       billed_km, billed_km > 2 * tracked_km AS overbilled
FROM trips JOIN hops USING (order_id)
GROUP BY order_id, rider_id, billed_km
