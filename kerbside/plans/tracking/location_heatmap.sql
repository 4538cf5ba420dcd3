-- Daily map tiles at three zoom levels, with geohashes found by halving the globe bit by bit.
WITH RECURSIVE pings AS (
    SELECT * FROM rider_locations
    WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL
      AND abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
), halves(location_id, step, code, own, own_low, own_high, other, other_low, other_high) AS (
    SELECT location_id, 0, 0::BIGINT, longitude, -180e0, 180e0, latitude, -90e0, 90e0 FROM pings
    UNION ALL
    SELECT location_id, step + 1, 2 * code + (own >= middle)::BIGINT, other, other_low, other_high,
           own, if(own >= middle, middle, own_low), if(own >= middle, own_high, middle)
    FROM (SELECT *, (own_low + own_high) / 2 AS middle FROM halves WHERE step < 35)
), hashed AS (
    SELECT pings.*, unnest([5, 6, 7]) AS zoom,
           array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> shift) & 31) + 1]
                            FOR shift IN range(30, -1, -5)], '') AS finest
    FROM pings JOIN halves USING (location_id)
    WHERE step = 35
)
SELECT update_timestamp::DATE AS map_date, left(finest, zoom) AS geohash, zoom, count(*) AS pings,
       count(DISTINCT rider_id) AS rider_count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM hashed
GROUP BY map_date, geohash, zoom
