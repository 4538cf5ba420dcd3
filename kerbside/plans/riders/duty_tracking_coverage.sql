-- Time on duty with and without a fresh ping, from counts of the sessions and pings that are valid at each moment.
WITH duty AS (
    SELECT rider_id, in_time AS began,
           coalesce(out_time, least(in_time::DATE + INTERVAL 1 DAY, TIMESTAMP '2025-03-17 14:00:00')) AS ended
    FROM rider_sessions
    WHERE rider_id IS NOT NULL AND in_time < ended
), steps(rider_id, moment, duty_step, ping_step) AS (
    SELECT rider_id, unnest([began, ended]), unnest([1, -1]), 0 FROM duty
    UNION ALL
    SELECT rider_id, unnest([update_timestamp, update_timestamp + INTERVAL 15 MINUTE]), 0, unnest([1, -1])
    FROM rider_locations
    WHERE update_timestamp IS NOT NULL AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
), spans AS (
    SELECT rider_id, sum(sum(duty_step)) OVER rider > 0 AS on_duty, sum(sum(ping_step)) OVER rider > 0 AS tracked,
           (epoch_us(lead(moment) OVER rider) - epoch_us(moment)) / 3600e6 AS hours
    FROM steps
    GROUP BY rider_id, moment
    WINDOW rider AS (PARTITION BY rider_id ORDER BY moment)
)
SELECT rider_id, sum(hours) AS duty_hours, sum(if(tracked, hours, 0)) AS tracked_hours,
       tracked_hours / duty_hours AS coverage
FROM spans
WHERE on_duty
GROUP BY rider_id
