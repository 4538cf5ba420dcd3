-- The clean-order board after the whole order feed.
SELECT o.order_id, o.order_status, o.order_source, o.seller_id, s.outlet_name, c.city, c.operational_city,
       o.cluster_id, c.cluster_name, scheduled_time::DATE AS order_date, dayname(scheduled_time) AS day_name,
       o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone,
       o.house_number || o.locality AS address, o.amount,
       scheduled_time, allot_time, accept_time, pickup_time, delivered_time, last_updated,
       date_sub('minute', scheduled_time, allot_time) AS allot_minutes,
       date_sub('minute', scheduled_time, accept_time) AS accept_minutes,
       date_sub('minute', scheduled_time, pickup_time) AS pickup_minutes,
       date_sub('minute', scheduled_time, delivered_time) AS delivered_minutes,
       if(allot_minutes BETWEEN 0 AND 30, 1, 0) AS allot_clean,
       if(accept_minutes BETWEEN 0 AND 30, 1, 0) AS accept_clean,
       if(pickup_minutes BETWEEN 3 AND 50, 1, 0) AS pickup_clean,
       if(delivered_minutes BETWEEN 10 AND 90, 1, 0) AS delivered_clean,
       allot_clean * accept_clean * pickup_clean * delivered_clean AS clean_order
FROM delivery_orders o
JOIN sellers s ON s.seller_id = o.seller_id
JOIN riders r ON r.rider_id = o.rider_id
JOIN service_clusters c ON c.cluster_id = o.cluster_id
WHERE last_updated::DATE = scheduled_time::DATE AND order_status < 10 AND order_source != 9
  AND r.profile IS NOT NULL AND s.chain_id NOT IN (85, 1662, 1717)
  AND NOT regexp_matches(c.cluster_name, '(?i)test|hub|zumbrik')
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY last_updated DESC) = 1
