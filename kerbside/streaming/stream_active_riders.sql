-- Reporting riders per cluster and sliding quarter hour after all pings.
WITH windows AS (
    SELECT cluster_id, rider_id,
           time_bucket(INTERVAL 5 MINUTE, update_timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT rider_id, update_timestamp FROM rider_locations) JOIN riders USING (rider_id)
    WHERE update_timestamp IS NOT NULL AND cluster_id IS NOT NULL
)
SELECT cluster_id, window_start, count(DISTINCT rider_id) AS active_riders, count(*) AS pings
FROM windows
GROUP BY cluster_id, window_start
