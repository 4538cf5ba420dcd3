-- The geo-exception board after the whole order feed.
WITH versions AS (
    SELECT *,
           nullif(regexp_extract(trip.pickup_lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS pickup_lat,
           nullif(regexp_extract(trip.pickup_lng, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS pickup_lng,
           nullif(regexp_extract(trip.delivered_lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lat,
           nullif(regexp_extract(trip.delivered_lng, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lng
    FROM delivery_orders
)
SELECT o.order_id, o.seller_id, s.outlet_name, o.order_source, o.amount, c.cluster_name, c.operational_city,
       o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone, o.locality,
       TIMESTAMP '2025-03-17 14:00:00' AS curr_time,
       last_updated, scheduled_time, allot_time, pickup_time, delivered_time,
       CASE WHEN isfinite(s.address.latitude + s.address.longitude + pickup_lat + pickup_lng) THEN
           round(2 * 6371000 * asin(sqrt(least(1, abs(
                     sin(radians(pickup_lat - s.address.latitude) / 2) ^ 2
                     + cos(radians(s.address.latitude)) * cos(radians(pickup_lat))
                     * sin(radians(pickup_lng - s.address.longitude) / 2) ^ 2
                 )))), 2)
       END AS pickup_distance_m,
       CASE WHEN isfinite(o.latitude + o.longitude + drop_lat + drop_lng) THEN
           round(2 * 6371000 * asin(sqrt(least(1, abs(
                     sin(radians(drop_lat - o.latitude) / 2) ^ 2
                     + cos(radians(o.latitude)) * cos(radians(drop_lat))
                     * sin(radians(drop_lng - o.longitude) / 2) ^ 2
                 )))), 2)
       END AS delivered_distance_m
FROM versions o
JOIN sellers s ON s.seller_id = o.seller_id
JOIN riders r ON r.rider_id = o.rider_id
JOIN service_clusters c ON c.cluster_id = o.cluster_id
WHERE order_source = 0 AND s.seller_status = 1 AND s.address IS NOT NULL AND r.profile IS NOT NULL
  AND regexp_matches(c.cluster_name, '(?i)alvora|brenik|corvath|delmira|eskarn') AND c.cluster_name NOT ILIKE '%hub%'
  AND (s.outlet_name NOT ILIKE '%crate%' OR o.awb ILIKE '%express%')
  AND abs(pickup_lat) <= 90 AND pickup_lat NOT IN (0, 28.47) AND abs(pickup_lng) <= 180
  AND abs(drop_lat) <= 90 AND drop_lat NOT IN (0, 28.47) AND abs(drop_lng) <= 180
  AND (pickup_distance_m > 200 OR delivered_distance_m > 1000)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY last_updated DESC) = 1
