-- Areas of touching busy cells, from the full list of which cell reaches which.
WITH RECURSIVE current_orders AS (
    SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
), placed AS (
    SELECT *, floor(latitude * 500)::BIGINT AS y, floor(longitude * 500)::BIGINT AS x
    FROM current_orders
    WHERE abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180
), busy AS (
    SELECT y, x FROM placed GROUP BY y, x QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reach(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM busy
    UNION
    SELECT r.y, r.x, b.y, b.x FROM reach r JOIN busy b ON abs(b.y - r.to_y) <= 1 AND abs(b.x - r.to_x) <= 1
), areas AS (
    SELECT y, x, min([to_y, to_x]) AS name FROM reach GROUP BY y, x
)
SELECT name[1] AS cell_y, name[2] AS cell_x, count(DISTINCT [y, x]) AS cells, count(*) AS order_count,
       count(DISTINCT cluster_id) AS cluster_count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM placed JOIN areas USING (y, x)
GROUP BY name
