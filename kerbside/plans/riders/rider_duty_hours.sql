-- Hours on duty per rider and day, from a count of the sessions that run at each moment.
WITH duty AS (
    SELECT rider_id, in_time AS began,
           coalesce(out_time, least(in_time::DATE + INTERVAL 1 DAY, TIMESTAMP '2025-03-17 14:00:00')) AS ended
    FROM rider_sessions
    WHERE rider_id IS NOT NULL AND in_time < ended
), rider_days AS (
    SELECT * FROM rider_attendance
    WHERE attendance_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY attendance_id DESC) = 1
), parts AS (
    SELECT rider_id, day::DATE AS duty_date, greatest(began, day) AS part_start,
           least(ended, day + INTERVAL 1 DAY) AS part_end
    FROM (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS day FROM duty)
), moments AS (
    SELECT rider_id, duty_date, moment, sum(sum(step)) OVER day AS running, lead(moment) OVER day AS next_moment
    FROM (SELECT *, unnest([part_start, part_end]) AS moment, unnest([1, -1]) AS step FROM parts)
    GROUP BY rider_id, duty_date, moment
    WINDOW day AS (PARTITION BY rider_id, duty_date ORDER BY moment)
)
SELECT m.rider_id, duty_date,
       sum(epoch_us(next_moment) - epoch_us(moment)) FILTER (running > 0) / 3600e6 AS duty_hours,
       count(*) FILTER (running = 0) AS stretches, min(moment) AS first_on, max(moment) AS last_off,
       nullif(any_value(total_working_hours), 'NaN'::DOUBLE) AS noted_hours
FROM moments m
LEFT JOIN rider_days a ON a.rider_id = m.rider_id AND a.attendance_date = duty_date
GROUP BY m.rider_id, duty_date
