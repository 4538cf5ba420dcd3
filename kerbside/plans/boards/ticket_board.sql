-- The ticket board after one cycle on 2025-03-17.
-- The CASE lists of codes give the labels that dashboards show.
SELECT ticket_id, date_raised, date_raised AS order_date, approved_date, closed_date, ticket_status, type_ticket, flag,
       CASE ticket_status
           WHEN 1 THEN 'Pending' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Revoked' WHEN 4 THEN 'SuperRevoked'
       END AS ticket_status_str,
       CASE type_ticket WHEN 1 THEN 'Rider' WHEN 2 THEN 'Seller' END AS type_ticket_str,
       CASE flag WHEN 1 THEN 'Unresolved' WHEN 2 THEN 'Resolved' WHEN 3 THEN 'Closed' END AS flag_str,
       CASE expired WHEN 1 THEN 'yes' WHEN 2 THEN 'No' END AS expired_str,
       t.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, t.seller_id, s.outlet_name, amount,
       t.cluster_id, c.cluster_name, c.city, category_id, description
FROM tickets t
LEFT JOIN riders r ON r.rider_id = t.rider_id
LEFT JOIN sellers s ON s.seller_id = t.seller_id
LEFT JOIN service_clusters c ON c.cluster_id = t.cluster_id
WHERE closed_date > TIMESTAMP '2025-03-10 00:00:00'
