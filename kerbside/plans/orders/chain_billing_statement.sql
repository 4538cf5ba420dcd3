-- Each chain's weekly statement.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
)
SELECT chain_id, date_trunc('week', delivered_time)::DATE AS week_start, count(*) AS deliveries,
       count(DISTINCT seller_id) AS outlets, count(*) - count(invoice.final_charge) AS uninvoiced,
       coalesce(sum(invoice.final_charge), 0)::DECIMAL(22, 2) AS fees,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS goods_value,
       coalesce(sum(amount) FILTER (payment_mode = 1), 0)::DECIMAL(22, 2) AS cash_collected,
       (cash_collected - fees)::DECIMAL(22, 2) AS net_due
FROM current_orders JOIN sellers USING (seller_id)
WHERE order_status = 5 AND delivered_time IS NOT NULL AND chain_id IS NOT NULL
GROUP BY chain_id, week_start
