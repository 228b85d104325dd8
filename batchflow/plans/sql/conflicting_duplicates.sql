-- include: raw_records
, versions AS (
    SELECT dt, id, line_id, arrival_rank,
           md5(concat_ws('|', coalesce(id_text, '<null>'), coalesce(title, '<null>'), coalesce(category_raw, '<null>'),
               coalesce(brand_raw, '<null>'), coalesce(price_text, '<null>'), coalesce(rating_text, '<null>'),
               coalesce(stock_text, '<null>'), coalesce(CAST(json_extract(line, '$.tags') AS VARCHAR), '<null>'),
               coalesce(warrantyInformation, '<null>'), coalesce(shippingInformation, '<null>'),
               coalesce(weight_text, '<null>'), coalesce(width_text, '<null>'), coalesce(height_text, '<null>'),
               coalesce(depth_text, '<null>'), coalesce(CASE WHEN json_type(line, '$.dimensions') = 'OBJECT' THEN 'o' END, '<null>'),
               coalesce(created_text, '<null>'), coalesce(source, '<null>'))) AS version
    FROM typed WHERE id IS NOT NULL
)
SELECT dt, id, count(*)::BIGINT AS records, count(DISTINCT version)::BIGINT AS versions,
       min_by(line_id, arrival_rank) AS first_line_id
FROM versions GROUP BY dt, id HAVING count(DISTINCT version) >= 2
