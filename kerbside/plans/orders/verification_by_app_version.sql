-- Deliveries confirmed with the one-time code, per version of the rider app.
WITH current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), current_codes AS (
    SELECT * FROM order_verifications
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp_updated DESC) = 1
)
SELECT app_version, count(*) AS deliveries, count(v.order_id) AS with_code,
       count(*) FILTER (is_verified = 1) AS verified,
       count(v.order_id) FILTER (is_sms_sent IS DISTINCT FROM 1) AS sms_missing,
       verified / nullif(with_code, 0) AS verified_rate, avg(attempts_total) FILTER (is_verified = 1) AS mean_attempts
FROM current_orders o JOIN riders USING (rider_id) LEFT JOIN current_codes v ON v.order_id = o.order_id
WHERE order_status = 5 AND app_version IS NOT NULL
GROUP BY app_version
