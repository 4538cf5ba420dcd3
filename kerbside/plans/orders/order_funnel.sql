-- How far orders get, per day and source.
-- The CASE lists of codes give the labels that dashboards show.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), progress AS (
    SELECT *,
           CASE
               WHEN delivered_time IS NOT NULL THEN 4 WHEN pickup_time IS NOT NULL THEN 3
               WHEN accept_time IS NOT NULL THEN 2 WHEN allot_time IS NOT NULL THEN 1
           END AS furthest
    FROM current_orders
    WHERE order_time IS NOT NULL
)
SELECT order_time::DATE AS order_date,
       coalesce(CASE order_source
                    WHEN 0 THEN 'seller' WHEN 1 THEN 'manager_new' WHEN 2 THEN 'manager_old' WHEN 3 THEN 'bulk_upload'
                    WHEN 4 THEN 'API' WHEN 5 THEN 'OneClick' WHEN 6 THEN 'RequestRider' WHEN 7 THEN 'PickupDrop'
                    WHEN 8 THEN 'PickupDropApis' WHEN 9 THEN 'ecom' WHEN 10 THEN 'Scheduled_later'
                END, 'unknown') AS order_source_str,
       count(*) AS placed, count(*) FILTER (furthest >= 1) AS allotted, count(*) FILTER (furthest >= 2) AS accepted,
       count(*) FILTER (furthest >= 3) AS picked_up, count(*) FILTER (furthest = 4) AS delivered,
       delivered / placed AS delivery_rate
FROM progress
GROUP BY order_date, order_source_str
