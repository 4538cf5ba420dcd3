-- Each rider's periods of unbroken tracking after all pings.
WITH times AS (
    SELECT *, lag(update_timestamp) OVER (PARTITION BY rider_id ORDER BY update_timestamp) AS time_before
    FROM (SELECT DISTINCT rider_id, update_timestamp FROM rider_locations)
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           sum(if(update_timestamp <= time_before + INTERVAL 15 MINUTE, 0, 1))
               OVER (PARTITION BY rider_id ORDER BY update_timestamp) AS stretch
    FROM times
)
SELECT rider_id, min(update_timestamp) AS first_ping, max(update_timestamp) AS last_ping, count(*) AS pings
FROM numbered
GROUP BY rider_id, stretch
