-- Service levels met per cluster and day, with subtotals.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), rated AS (
    SELECT city, cluster_id, order_time::DATE AS order_date,
           pickup_time < order_time + to_minutes(coalesce(slas[1].pickup_sla, 15)) AS pickup,
           delivered_time < order_time + to_minutes(coalesce(slas[1].delivered_sla, 45)) AS delivery
    FROM current_orders JOIN sellers USING (seller_id) JOIN service_clusters USING (cluster_id)
    WHERE order_time IS NOT NULL
)
SELECT CASE grouping(city, cluster_id, order_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'cluster' WHEN 3 THEN 'city' ELSE 'total'
       END AS grain,
       city, cluster_id, order_date, count(*) AS order_count, count(*) FILTER (pickup) AS pickup_met,
       count(*) FILTER (delivery) AS delivery_met, count(*) FILTER (pickup AND delivery) AS both_met,
       both_met / order_count AS met_rate
FROM rated
GROUP BY ROLLUP (city, cluster_id, order_date)
HAVING count(*) > 0
