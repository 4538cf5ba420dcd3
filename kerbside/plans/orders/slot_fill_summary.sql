-- Slot bookings per cluster, local day and slot.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), bookings AS (
    SELECT o.cluster_id, order_status, r.rider_id,
           scheduled_time + INTERVAL 330 MINUTE AS local_start, local_start::TIME AS clock,
           regexp_matches(r.profile.first_name || ' ' || r.profile.last_name, '(?is)dummy|standby|green.*crate')
               AS stand_in
    FROM current_orders o LEFT JOIN riders r ON r.rider_id = o.rider_id
    WHERE awb ILIKE '%scheduled%' AND o.cluster_id IS NOT NULL AND scheduled_time IS NOT NULL
)
SELECT cluster_id, local_start::DATE AS local_date,
       CASE
           WHEN clock BETWEEN '07:00:00' AND '09:29:00' THEN 'S1'
           WHEN clock BETWEEN '09:30:00' AND '12:00:00' THEN 'S2'
           WHEN clock BETWEEN '17:00:00' AND '19:29:00' THEN 'S3'
           WHEN clock BETWEEN '19:30:00' AND '22:00:00' THEN 'S4'
           ELSE 'other'
       END AS slot,
       count(*) AS order_count, count(*) FILTER (rider_id IS NULL) AS without_rider,
       count(*) FILTER (stand_in) AS with_stand_in, count(*) FILTER (order_status = 5) AS delivered,
       count(*) FILTER (order_status = 302) AS cancelled,
       (order_count - without_rider - with_stand_in) / order_count AS fill_rate
FROM bookings
GROUP BY cluster_id, local_date, slot
