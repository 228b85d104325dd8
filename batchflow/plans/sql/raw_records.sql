-- Raw-zone records with the clean step's casts, in DuckDB.
-- Non-blank lines are records; a line that is not a JSON object has all fields NULL.
valid_lines AS (
    SELECT line_id, dt, object_key, line_no, landed_at,
           regexp_matches(line, '^\s*$') AS is_blank,
           CASE WHEN json_valid(line) THEN line END AS jline
    FROM raw_product_lines
),
lines AS (
    SELECT line_id, dt, object_key, line_no, landed_at, is_blank,
           coalesce(json_type(jline) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(jline) = 'OBJECT' THEN jline END AS line
    FROM valid_lines
),
raw AS (
    SELECT line_id, dt, object_key, line_no, landed_at, is_obj, line,
           CASE WHEN is_obj THEN json_extract_string(line, '$.id') END AS id_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.title') END AS title,
           CASE WHEN is_obj THEN json_extract_string(line, '$.category') END AS category_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.brand') END AS brand_raw,
           CASE WHEN is_obj THEN json_extract_string(line, '$.price') END AS price_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.rating') END AS rating_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.stock') END AS stock_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.weight') END AS weight_text,
           CASE WHEN is_obj AND json_type(line, '$.dimensions') = 'OBJECT'
                THEN json_extract_string(line, '$.dimensions.width') END AS width_text,
           CASE WHEN is_obj AND json_type(line, '$.dimensions') = 'OBJECT'
                THEN json_extract_string(line, '$.dimensions.height') END AS height_text,
           CASE WHEN is_obj AND json_type(line, '$.dimensions') = 'OBJECT'
                THEN json_extract_string(line, '$.dimensions.depth') END AS depth_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.created_at') END AS created_text,
           CASE WHEN is_obj THEN json_extract_string(line, '$.source') END AS source,
           CASE WHEN is_obj THEN json_extract_string(line, '$.warrantyInformation') END AS warrantyInformation,
           CASE WHEN is_obj THEN json_extract_string(line, '$.shippingInformation') END AS shippingInformation,
           CASE WHEN is_obj AND json_type(line, '$.tags') = 'ARRAY'
                THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags
    FROM lines
    WHERE NOT is_blank
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(id_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id_text) AS BIGINT)
                ELSE TRY_CAST(trunc(TRY_CAST(id_text AS DOUBLE)) AS BIGINT) END AS id,
           CASE WHEN regexp_matches(trim(stock_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stock_text) AS BIGINT)
                ELSE TRY_CAST(trunc(TRY_CAST(stock_text AS DOUBLE)) AS BIGINT) END AS stock,
           TRY_CAST(price_text AS DOUBLE) AS price,
           TRY_CAST(rating_text AS DOUBLE) AS rating,
           TRY_CAST(weight_text AS DOUBLE) AS weight,
           TRY_CAST(width_text AS DOUBLE) AS width,
           TRY_CAST(height_text AS DOUBLE) AS height,
           TRY_CAST(depth_text AS DOUBLE) AS depth,
           CASE WHEN regexp_matches(created_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(created_text AS DATE) END AS created_at,
           coalesce(category_raw, 'misc') AS category,
           coalesce(brand_raw, 'Unknown') AS brand,
           row_number() OVER (PARTITION BY dt, (CASE WHEN regexp_matches(trim(id_text), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(id_text) AS BIGINT)
                ELSE TRY_CAST(trunc(TRY_CAST(id_text AS DOUBLE)) AS BIGINT) END)
                ORDER BY landed_at, object_key, line_no) AS arrival_rank
    FROM raw
),
clean AS (
    SELECT id, title, category, brand, price, rating, stock, tags, warrantyInformation, shippingInformation,
           weight, width, height, depth, created_at, source, dt, price <= 1e6 AS is_price_reasonable
    FROM typed
    WHERE arrival_rank = 1 AND price >= 0 AND stock >= 0
)
