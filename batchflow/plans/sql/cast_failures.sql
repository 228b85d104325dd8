-- include: raw_records
, obj AS (SELECT * FROM typed WHERE is_obj),
cells AS (
    SELECT dt, 'id' AS field, id_text IS NOT NULL AS present, id_text IS NOT NULL AND id IS NULL AS failed FROM obj
    UNION ALL SELECT dt, 'stock', stock_text IS NOT NULL, stock_text IS NOT NULL AND stock IS NULL FROM obj
    UNION ALL SELECT dt, 'price', price_text IS NOT NULL, price_text IS NOT NULL AND price IS NULL FROM obj
    UNION ALL SELECT dt, 'rating', rating_text IS NOT NULL, rating_text IS NOT NULL AND rating IS NULL FROM obj
    UNION ALL SELECT dt, 'weight', weight_text IS NOT NULL, weight_text IS NOT NULL AND weight IS NULL FROM obj
    UNION ALL SELECT dt, 'width', width_text IS NOT NULL, width_text IS NOT NULL AND width IS NULL FROM obj
    UNION ALL SELECT dt, 'height', height_text IS NOT NULL, height_text IS NOT NULL AND height IS NULL FROM obj
    UNION ALL SELECT dt, 'depth', depth_text IS NOT NULL, depth_text IS NOT NULL AND depth IS NULL FROM obj
    UNION ALL SELECT dt, 'created_at', created_text IS NOT NULL, created_text IS NOT NULL AND created_at IS NULL FROM obj
)
SELECT dt, field, count_if(present)::BIGINT AS present_count, count_if(failed)::BIGINT AS failed_count
FROM cells GROUP BY dt, field
