-- The periods in which each order kept its status, rider and cluster.
WITH distinct_versions AS (
    SELECT DISTINCT order_id, last_updated, order_status, rider_id, cluster_id FROM delivery_orders
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY last_updated)
           - row_number() OVER (PARTITION BY order_id, order_status, rider_id, cluster_id ORDER BY last_updated)
           AS island
    FROM distinct_versions
)
SELECT order_id, min(last_updated) AS valid_from,
       lead(min(last_updated)) OVER (PARTITION BY order_id ORDER BY min(last_updated)) AS valid_to,
       order_status, rider_id, cluster_id, count(*) AS versions, valid_to IS NULL AS is_current
FROM islands
GROUP BY order_id, order_status, rider_id, cluster_id, island
