-- Rider accounts that are linked by phone numbers, from the full list of which account reaches which.
WITH RECURSIVE phones AS (
    SELECT rider_id, regexp_replace(unnest([allotted_phone, profile.personal_phone]), '[^0-9]', '', 'g') AS phone
    FROM riders
), pairs AS (
    SELECT a.rider_id, b.rider_id AS other FROM phones a JOIN phones b USING (phone) WHERE phone != ''
), reach AS (
    SELECT * FROM pairs
    UNION
    SELECT reach.rider_id, pairs.other FROM reach JOIN pairs ON pairs.rider_id = reach.other
)
SELECT group_id, rider_id, cluster_id, rider_status, count(*) OVER linked AS accounts,
       count(*) FILTER (rider_status = 1) OVER linked AS active_accounts
FROM (SELECT rider_id, min(other) AS group_id FROM reach GROUP BY rider_id) JOIN riders USING (rider_id)
WINDOW linked AS (PARTITION BY group_id)
QUALIFY accounts > 1
