-- Cash collected and ticket charges per rider and day, with a running total.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), entries(rider_id, entry_date, amount, is_cash) AS (
    SELECT rider_id, delivered_time::DATE, amount, true FROM current_orders WHERE order_status = 5 AND payment_mode = 1
    UNION ALL
    SELECT rider_id, approved_date::DATE, amount, false FROM tickets WHERE type_ticket = 1 AND ticket_status = 2
)
SELECT rider_id, entry_date, count(*) FILTER (is_cash) AS cash_orders, count(*) FILTER (NOT is_cash) AS ticket_count,
       coalesce(sum(amount) FILTER (is_cash), 0)::DECIMAL(22, 2) AS cash_amount,
       coalesce(sum(amount) FILTER (NOT is_cash), 0)::DECIMAL(22, 2) AS ticket_amount,
       coalesce(sum(sum(amount)) OVER (PARTITION BY rider_id ORDER BY entry_date), 0)::DECIMAL(22, 2) AS running_total
FROM entries
WHERE rider_id IS NOT NULL AND entry_date IS NOT NULL
GROUP BY rider_id, entry_date
