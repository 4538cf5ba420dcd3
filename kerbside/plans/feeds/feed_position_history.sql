-- The order feed's volume and position at every minute.
WITH cycles AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-03 00:01:00', TIMESTAMP '2025-03-17 14:00:00', INTERVAL 1 MINUTE))
           AS cycle_time
), volumes AS (
    SELECT cycle_time, count(DISTINCT order_id) AS changed_orders
    FROM cycles
    LEFT JOIN delivery_orders ON last_updated > cycle_time - INTERVAL 1 MINUTE AND last_updated <= cycle_time
    GROUP BY cycle_time
)
SELECT cycle_time, changed_orders, last_updated AS high_water_mark,
       (epoch_us(cycle_time) - epoch_us(last_updated)) / 1e6 AS lag_seconds
FROM volumes ASOF LEFT JOIN (SELECT DISTINCT last_updated FROM delivery_orders) ON cycle_time >= last_updated
