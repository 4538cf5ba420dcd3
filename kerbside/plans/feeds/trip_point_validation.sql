-- The verdict on each point of every current order's trip.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), points AS (
    SELECT order_id,
           unnest(['acceptance', 'arrival', 'pickup', 'delivered']) AS trip_step,
           unnest([trip.acceptance_lat, trip.arrival_lat, trip.pickup_lat, trip.delivered_lat]) AS lat_text,
           unnest([trip.acceptance_lng, trip.arrival_lng, trip.pickup_lng, trip.delivered_lng]) AS lng_text
    FROM current_orders
    WHERE trip IS NOT NULL
), parsed AS (
    SELECT *,
           nullif(regexp_extract(lat_text, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS lat,
           nullif(regexp_extract(lng_text, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS lng
    FROM points
)
SELECT order_id, trip_step,
       CASE
           WHEN lat_text IS NULL OR lower(trim(lat_text, ' ')) IN ('', 'null') THEN 'missing'
           WHEN lng_text IS NULL OR lower(trim(lng_text, ' ')) IN ('', 'null') THEN 'missing'
           WHEN lat IS NULL OR lng IS NULL THEN 'malformed'
           WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range'
           WHEN lat IN (0, 28.47) THEN 'placeholder'
           ELSE 'ok'
       END AS verdict,
       if(verdict = 'ok', lat, NULL) AS latitude, if(verdict = 'ok', lng, NULL) AS longitude
FROM parsed
