-- Time to close and the age of open tickets per category.
WITH raised AS (
    SELECT *, TIMESTAMP '2025-03-17 14:00:00' AS as_of, coalesce(closed_date <= as_of, false) AS closed,
           (epoch_us(closed_date) - epoch_us(date_raised)) / 3600e6 AS close_hours,
           (epoch_us(as_of) - epoch_us(date_raised)) / 3600e6 AS age_hours
    FROM tickets
    WHERE category_id IS NOT NULL AND date_raised <= as_of
)
SELECT category_id, count(*) AS ticket_count, count(*) FILTER (closed) AS closed_count,
       median(close_hours) FILTER (closed AND close_hours >= 0) AS median_close_hours,
       count(*) FILTER (NOT closed AND age_hours < 24) AS open_new,
       count(*) FILTER (NOT closed AND age_hours >= 24 AND age_hours < 168) AS open_week,
       count(*) FILTER (NOT closed AND age_hours >= 168) AS open_older,
       coalesce(sum(amount) FILTER (ticket_status = 2), 0)::DECIMAL(22, 2) AS approved_amount
FROM raised
GROUP BY category_id
