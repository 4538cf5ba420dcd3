-- Time on duty and at work per rider, from counts of the sessions and orders that run at each moment.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), duty AS (
    SELECT rider_id, in_time AS began,
           coalesce(out_time, least(in_time::DATE + INTERVAL 1 DAY, TIMESTAMP '2025-03-17 14:00:00')) AS ended
    FROM rider_sessions
    WHERE rider_id IS NOT NULL AND in_time < ended
), steps(rider_id, moment, duty_step, busy_step) AS (
    SELECT rider_id, unnest([began, ended]), unnest([1, -1]), 0 FROM duty
    UNION ALL
    SELECT rider_id, unnest([accept_time, delivered_time]), 0, unnest([1, -1])
    FROM current_orders
    WHERE rider_id IS NOT NULL AND accept_time < delivered_time
), spans AS (
    SELECT rider_id, sum(sum(duty_step)) OVER rider > 0 AS on_duty, sum(sum(busy_step)) OVER rider > 0 AS busy,
           (epoch_us(lead(moment) OVER rider) - epoch_us(moment)) / 1e6 AS seconds
    FROM steps
    GROUP BY rider_id, moment
    WINDOW rider AS (PARTITION BY rider_id ORDER BY moment)
)
SELECT rider_id, sum(if(on_duty, seconds, 0)) AS duty_seconds, sum(if(busy, seconds, 0)) AS busy_seconds,
       sum(if(on_duty AND busy, seconds, 0)) AS busy_on_duty_seconds,
       busy_on_duty_seconds / nullif(duty_seconds, 0) AS utilization
FROM spans
GROUP BY rider_id
