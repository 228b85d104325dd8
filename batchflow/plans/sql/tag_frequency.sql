-- Products carrying each tag per warehouse date.
SELECT dt, tag, count(DISTINCT id)::BIGINT AS products
FROM (SELECT dt, id, unnest(tags) AS tag FROM warehouse_products WHERE id IS NOT NULL)
WHERE tag IS NOT NULL GROUP BY dt, tag
