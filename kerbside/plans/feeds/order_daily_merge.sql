-- The merge log, from the table as it stands after each day.
WITH batches AS (
    SELECT last_updated::DATE AS batch_date, count(*) AS rows_read, max(last_updated) AS high_water_mark
    FROM delivery_orders
    GROUP BY ALL
), states AS (
    SELECT b.*, order_id, min(last_updated)::DATE AS first_date, max(last_updated)::DATE AS last_date,
           first(order_status ORDER BY last_updated DESC) AS status
    FROM batches b JOIN delivery_orders ON last_updated <= high_water_mark
    GROUP BY ALL
)
SELECT batch_date, rows_read,
       count(*) FILTER (first_date = batch_date) AS inserted,
       count(*) FILTER (first_date < batch_date AND last_date = batch_date) AS updated,
       count(*) AS table_rows, count(*) FILTER (status = 5) AS delivered_rows, high_water_mark
FROM states
GROUP BY batch_date, rows_read, high_water_mark
