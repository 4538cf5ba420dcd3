-- The verification board after both feeds.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), current_codes AS (
    SELECT * FROM order_verifications
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_updated DESC) = 1
), trips AS (
    SELECT *,
           nullif(regexp_extract(trip.delivered_lat, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lat,
           nullif(regexp_extract(trip.delivered_lng, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE AS drop_lng
    FROM current_orders
    WHERE trip IS NOT NULL
)
SELECT o.order_id, s.outlet_name, amount, order_status, order_source, s.chain_id, receiver_mobile, otp,
       if(is_sms_sent = 1, 'YES', 'NO') AS sms_sent_str, if(is_verified = 1, 'YES', 'NO') AS verified_str,
       is_verified, attempts_total, attempts_resend, acknowledgement_recvd,
       o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone,
       r.profile.personal_phone AS personal_phone, r.app_version, o.cluster_id, c.cluster_name,
       TIMESTAMP '2025-03-17 14:00:00' AS curr_time,
       scheduled_time, allot_time, accept_time, pickup_time, delivered_time, timestamp_verified, timestamp_updated,
       CASE WHEN isfinite(v.latitude + v.longitude + drop_lat + drop_lng) THEN
           round(2 * 6371000 * asin(sqrt(least(1, abs(
                     sin(radians(drop_lat - v.latitude) / 2) ^ 2
                     + cos(radians(v.latitude)) * cos(radians(drop_lat))
                     * sin(radians(drop_lng - v.longitude) / 2) ^ 2
                 )))), 2)
       END AS distance_m,
       round((epoch_us(curr_time) - epoch_us(scheduled_time)) / 60e6)::BIGINT AS time_past_scheduling,
       round((epoch_us(allot_time) - epoch_us(scheduled_time)) / 60e6)::BIGINT AS time_to_allot,
       round((epoch_us(accept_time) - epoch_us(allot_time)) / 60e6)::BIGINT AS time_to_accept,
       round((epoch_us(pickup_time) - epoch_us(scheduled_time)) / 60e6)::BIGINT AS time_to_pickup,
       time_past_scheduling AS time_to_verify,
       round((epoch_us(delivered_time) - epoch_us(scheduled_time)) / 60e6)::BIGINT AS time_to_deliver
FROM current_codes v
JOIN trips o ON o.order_id = v.order_id
JOIN sellers s ON s.seller_id = o.seller_id
JOIN riders r ON r.rider_id = o.rider_id
JOIN service_clusters c ON c.cluster_id = o.cluster_id
WHERE r.profile IS NOT NULL
