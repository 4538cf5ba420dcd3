-- The nearest service cluster to each order, by measuring all pairs.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), addresses AS (
    SELECT * FROM current_orders WHERE abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
), pairs AS (
    SELECT order_id, c.cluster_id, c.cluster_name,
           2 * 6367000 * asin(sqrt(least(1, abs(
               sin(radians(c.latitude - o.latitude) / 2) ^ 2
               + cos(radians(o.latitude)) * cos(radians(c.latitude))
               * sin(radians(c.longitude - o.longitude) / 2) ^ 2
           )))) AS metres
    FROM addresses o, service_clusters c
    WHERE abs(c.latitude) <= 90 AND c.latitude NOT IN (0, 28.47) AND abs(c.longitude) <= 180
), best AS (
    SELECT * FROM pairs
    WHERE NOT regexp_matches(cluster_name, '(?i)test|hub|dispatch')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY metres, cluster_id) = 1
)
SELECT o.order_id, o.cluster_id, best.cluster_id AS nearest_cluster_id, best.metres AS nearest_m, own.metres AS own_m,
       coalesce(own_m - nearest_m > 1000, false) AS misplaced
FROM addresses o
LEFT JOIN best ON best.order_id = o.order_id
LEFT JOIN pairs own ON own.order_id = o.order_id AND own.cluster_id = o.cluster_id
