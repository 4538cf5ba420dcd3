-- Each record as one-minute cycles by stamp leave it. A version is missed if one at least as new came a cycle earlier.
WITH versions(feed, record_id, stamp, status) AS (
    SELECT 'delivery_orders', order_id, last_updated, order_status FROM delivery_orders
    UNION
    SELECT 'order_verifications', order_id, timestamp_updated, is_verified FROM order_verifications
    UNION
    SELECT 'delivery_requests', request_id, last_updated, request_status FROM delivery_requests
), arrivals AS (
    SELECT feed, if(feed = 'delivery_requests', request_id, order_id) AS record_id, stamp, min(arrived_at) AS arrived_at
    FROM feed_arrivals
    GROUP BY ALL
), cycled AS (
    SELECT *, date_trunc('minute', coalesce(arrived_at, stamp) + INTERVAL 59999999 MICROSECOND) AS cycle
    FROM versions LEFT JOIN arrivals USING (feed, record_id, stamp)
), judged AS (
    SELECT *, cycle = min(cycle) OVER (PARTITION BY feed ORDER BY stamp DESC) AS taken FROM cycled
)
SELECT feed, record_id,
       max(stamp) FILTER (taken) AS board_stamp,
       last(status ORDER BY stamp) FILTER (taken) AS board_status,
       max(cycle) FILTER (taken) AS stored_at,
       max(stamp) AS current_stamp,
       last(status ORDER BY stamp) AS current_status,
       count(*) FILTER (NOT taken) AS missed_versions,
       CASE WHEN board_stamp = current_stamp THEN 'current' WHEN board_stamp IS NULL THEN 'absent' ELSE 'stale' END
           AS verdict
FROM judged
GROUP BY feed, record_id
