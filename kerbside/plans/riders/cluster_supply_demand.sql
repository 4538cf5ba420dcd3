-- Orders due and riders on duty per cluster and hour.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), duty AS (
    SELECT rider_id, in_time AS began,
           coalesce(out_time, least(in_time::DATE + INTERVAL 1 DAY, TIMESTAMP '2025-03-17 14:00:00')) AS ended
    FROM rider_sessions
    WHERE rider_id IS NOT NULL AND in_time < ended
), hours(cluster_id, hour_start, order_id, rider_id) AS (
    SELECT cluster_id, date_trunc('hour', scheduled_time), order_id, NULL FROM current_orders
    UNION ALL
    SELECT cluster_id, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)), NULL, rider_id
    FROM duty JOIN riders USING (rider_id)
)
SELECT cluster_id, hour_start, count(order_id) AS order_count, count(DISTINCT rider_id) AS riders_on_duty,
       order_count / nullif(riders_on_duty, 0) AS orders_per_rider
FROM hours
WHERE cluster_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY cluster_id, hour_start
