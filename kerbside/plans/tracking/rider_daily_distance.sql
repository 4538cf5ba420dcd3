-- The distance that each rider covered per day.
WITH fixes AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY rider_id, update_timestamp ORDER BY location_id DESC) = 1
), pairs AS (
    SELECT *, lag(latitude) OVER day AS from_lat, lag(longitude) OVER day AS from_lng,
           (epoch_us(update_timestamp) - epoch_us(lag(update_timestamp) OVER day)) / 1e6 AS seconds
    FROM fixes
    WINDOW day AS (PARTITION BY rider_id, update_timestamp::DATE ORDER BY update_timestamp)
), hops AS (
    SELECT *,
           2 * 6367000 * asin(sqrt(least(1, abs(
               sin(radians(latitude - from_lat) / 2) ^ 2
               + cos(radians(from_lat)) * cos(radians(latitude))
               * sin(radians(longitude - from_lng) / 2) ^ 2
           )))) AS metres
    FROM pairs
)
SELECT rider_id, update_timestamp::DATE AS track_date, count(*) AS fixes,
       count(*) FILTER (metres > 40 * seconds) AS jumps, count(*) FILTER (seconds > 900) AS gaps,
       coalesce(sum(metres) FILTER (metres <= 40 * seconds), 0) AS distance_m
FROM hops
GROUP BY rider_id, track_date
