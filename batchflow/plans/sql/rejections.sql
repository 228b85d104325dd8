-- include: raw_records
SELECT line_id, dt, NULL::BIGINT AS id, CASE WHEN is_blank THEN 'blank' ELSE 'malformed' END AS reason
FROM lines WHERE is_blank OR NOT is_obj
UNION ALL
SELECT line_id, dt, id,
       CASE WHEN arrival_rank > 1 THEN 'duplicate'
            WHEN price IS NULL THEN 'null_price' WHEN price < 0 THEN 'negative_price'
            WHEN stock IS NULL THEN 'null_stock' WHEN stock < 0 THEN 'negative_stock' END AS reason
FROM typed
WHERE is_obj AND (arrival_rank > 1 OR price IS NULL OR price < 0 OR stock IS NULL OR stock < 0)
