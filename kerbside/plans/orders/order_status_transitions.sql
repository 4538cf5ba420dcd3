-- Moves between order statuses, with their waits and rider swaps.
WITH stay_starts AS (
    SELECT *, lag(rider_id) OVER in_order AS rider_before
    FROM (SELECT DISTINCT order_id, last_updated, order_status, rider_id FROM delivery_orders)
    WHERE order_status IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY last_updated)
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER in_order
), moves AS (
    SELECT *, lag(order_status) OVER stays AS from_status,
           (epoch_us(last_updated) - epoch_us(lag(last_updated) OVER stays)) / 1e6 AS seconds
    FROM stay_starts
    WINDOW stays AS (PARTITION BY order_id ORDER BY last_updated)
)
SELECT from_status, order_status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(*) FILTER (rider_id != rider_before) AS rider_swaps
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
