-- Where and for how long riders stood still.
WITH fixes AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY rider_id, update_timestamp ORDER BY location_id DESC) = 1
), pairs AS (
    SELECT *, lag(latitude) OVER rider AS from_lat, lag(longitude) OVER rider AS from_lng,
           lag(update_timestamp) OVER rider AS from_time
    FROM fixes
    WINDOW rider AS (PARTITION BY rider_id ORDER BY update_timestamp)
), hops AS (
    SELECT *,
           update_timestamp <= from_time + INTERVAL 15 MINUTE
           AND 2 * 6367000 * asin(sqrt(least(1, abs(
                   sin(radians(latitude - from_lat) / 2) ^ 2
                   + cos(radians(from_lat)) * cos(radians(latitude))
                   * sin(radians(longitude - from_lng) / 2) ^ 2
               )))) <= 50 AS linked
    FROM pairs
), chains AS (
    SELECT *, sum(if(linked, 0, 1)) OVER (PARTITION BY rider_id ORDER BY update_timestamp) AS chain FROM hops
)
SELECT rider_id, min(update_timestamp) AS stop_start, max(update_timestamp) AS stop_end, count(*) AS fixes,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM chains
GROUP BY rider_id, chain
HAVING stop_end >= stop_start + INTERVAL 10 MINUTE
