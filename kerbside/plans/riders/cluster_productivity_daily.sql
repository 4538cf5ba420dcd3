-- Orders per working rider for every cluster and day.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
)
SELECT cluster_id, scheduled_time::DATE AS order_date, cluster_name, city,
       count(*) AS cluster_orders, count(DISTINCT rider_id) AS cluster_riders,
       floor(10 * cluster_orders / nullif(cluster_riders, 0) + 0.5) / 10 AS cluster_avg
FROM current_orders JOIN sellers USING (seller_id) JOIN service_clusters USING (cluster_id)
WHERE scheduled_time IS NOT NULL AND order_status IN (0, 1, 2, 3, 4, 5, 6, 8) AND order_source != 9
  AND chain_id != 85 AND outlet_name NOT ILIKE '%reverse%' AND NOT regexp_matches(cluster_name, '(?i)test|hub')
GROUP BY cluster_id, order_date, cluster_name, city
