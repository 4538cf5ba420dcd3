-- The share of orders with believable stage times per cluster, for a day and for the week up to it.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), days AS (
    SELECT cluster_id, scheduled_time::DATE AS order_date, count(*) AS order_count,
           count(*) FILTER (date_sub('minute', scheduled_time, allot_time) BETWEEN 0 AND 30
                        AND date_sub('minute', scheduled_time, accept_time) BETWEEN 0 AND 30
                        AND date_sub('minute', scheduled_time, pickup_time) BETWEEN 3 AND 50
                        AND date_sub('minute', scheduled_time, delivered_time) BETWEEN 10 AND 90) AS clean_orders
    FROM current_orders
    WHERE cluster_id IS NOT NULL AND scheduled_time IS NOT NULL AND order_status < 10 AND order_source != 9
    GROUP BY cluster_id, order_date
)
SELECT *, clean_orders / order_count AS clean_rate,
       (SELECT sum(w.clean_orders) / sum(w.order_count) FROM days w
        WHERE w.cluster_id = d.cluster_id AND d.order_date - w.order_date BETWEEN 0 AND 6) AS week_rate
FROM days d
