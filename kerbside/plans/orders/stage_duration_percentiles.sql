-- Exact percentiles of the minutes to each stage per cluster.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), durations AS (
    SELECT cluster_id, unnest(['allot', 'accept', 'pickup', 'delivered']) AS stage,
           date_sub('minute', scheduled_time, unnest([allot_time, accept_time, pickup_time, delivered_time])) AS minutes
    FROM current_orders
)
SELECT cluster_id, stage, count(*) AS order_count,
       list(minutes ORDER BY minutes)[(50 * order_count + 99) // 100] AS p50,
       list(minutes ORDER BY minutes)[(90 * order_count + 99) // 100] AS p90,
       list(minutes ORDER BY minutes)[(99 * order_count + 99) // 100] AS p99,
       avg(minutes) AS mean_minutes
FROM durations
WHERE cluster_id IS NOT NULL AND minutes IS NOT NULL
GROUP BY cluster_id, stage
