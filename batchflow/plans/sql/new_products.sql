-- include: raw_records
, firsts AS (SELECT id, min(dt) AS first_dt FROM typed WHERE id IS NOT NULL GROUP BY id)
SELECT id, first_dt FROM firsts
WHERE id NOT IN (SELECT id FROM warehouse_products WHERE id IS NOT NULL)
