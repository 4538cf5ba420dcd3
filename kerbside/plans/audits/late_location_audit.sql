-- Late and repeated pings per rider.
WITH arrivals AS (
    SELECT *, epoch_us(max(update_timestamp) OVER earlier) - epoch_us(update_timestamp) AS behind
    FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
    WINDOW earlier AS (PARTITION BY rider_id ORDER BY location_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT rider_id, count(*) AS pings, count(*) FILTER (behind > 0) AS late_pings,
       greatest(max(behind), 0) / 1e6 AS max_lateness_seconds,
       count(*) - count(DISTINCT update_timestamp) AS repeated_pings,
       arg_max(coalesce(behind > 0, false), location_id) AS last_is_late
FROM arrivals
GROUP BY rider_id
