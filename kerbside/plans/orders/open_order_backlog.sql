-- Open orders per cluster at every quarter hour.
WITH snapshots AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-03-17 14:00:00', INTERVAL 15 MINUTE))
           AS snapshot_time
), spans AS (
    SELECT *, lead(last_updated, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY last_updated) AS replaced_at
    FROM (SELECT DISTINCT order_id, last_updated, order_status, cluster_id FROM delivery_orders)
)
SELECT cluster_id, snapshot_time, count(*) AS open_orders,
       count(*) FILTER (order_status = 0) AS unassigned, count(*) FILTER (order_status = 4) AS collected
FROM snapshots JOIN spans ON last_updated <= snapshot_time AND snapshot_time < replaced_at
WHERE order_status IN (0, 1, 2, 3, 4, 8) AND cluster_id IS NOT NULL
GROUP BY cluster_id, snapshot_time
