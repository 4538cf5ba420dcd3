-- The ten outlets per city with the most late deliveries.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rated AS (
    SELECT city_id, seller_id, outlet_name,
           delivered_time >= order_time + to_minutes(coalesce(slas[1].delivered_sla, 45)) AS late,
           (SELECT count(*) FROM order_calls WHERE order_id = o.order_id) AS calls
    FROM current_orders o JOIN sellers USING (seller_id)
    WHERE order_status = 5 AND order_time IS NOT NULL AND delivered_time IS NOT NULL AND city_id IS NOT NULL
), outlets AS (
    SELECT city_id, seller_id, outlet_name, count(*) AS deliveries, count(*) FILTER (late) AS late_deliveries,
           sum(calls) FILTER (late)::BIGINT AS late_calls
    FROM rated
    GROUP BY ALL
)
SELECT city_id,
       row_number() OVER (PARTITION BY city_id ORDER BY late_deliveries DESC, deliveries, seller_id)::INTEGER AS place,
       seller_id, outlet_name, deliveries, late_deliveries, late_deliveries / deliveries AS late_rate, late_calls
FROM outlets
WHERE late_deliveries > 0
QUALIFY place <= 10
