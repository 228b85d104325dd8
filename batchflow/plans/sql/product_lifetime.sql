-- Presence of each product in the warehouse.
SELECT id, CAST(min(dt) AS DATE) AS first_day, CAST(max(dt) AS DATE) AS last_day,
       count(DISTINCT dt)::INTEGER AS days_present,
       (date_diff('day', CAST(min(dt) AS DATE), CAST(max(dt) AS DATE)) + 1 - count(DISTINCT dt))::INTEGER AS days_absent
FROM warehouse_products WHERE id IS NOT NULL GROUP BY id
