-- Per processed date and column: rows, nulls (NaN as null in doubles), distinct values, numeric range.
WITH p AS (SELECT * FROM processed_products),
cells AS (
    SELECT dt, 'id' AS column_name, id IS NULL AS is_null, CAST(id AS VARCHAR) AS k, CAST(id AS DOUBLE) AS v FROM p
    UNION ALL SELECT dt, 'title', title IS NULL, title, NULL FROM p
    UNION ALL SELECT dt, 'category', category IS NULL, category, NULL FROM p
    UNION ALL SELECT dt, 'brand', brand IS NULL, brand, NULL FROM p
    UNION ALL SELECT dt, 'price', price IS NULL OR CAST(price AS VARCHAR) = 'nan', CAST(price AS VARCHAR), price FROM p
    UNION ALL SELECT dt, 'rating', rating IS NULL OR CAST(rating AS VARCHAR) = 'nan', CAST(rating AS VARCHAR), rating FROM p
    UNION ALL SELECT dt, 'stock', stock IS NULL, CAST(stock AS VARCHAR), CAST(stock AS DOUBLE) FROM p
    UNION ALL SELECT dt, 'tags', tags IS NULL, CAST(to_json(tags) AS VARCHAR), NULL FROM p
    UNION ALL SELECT dt, 'warrantyInformation', warrantyInformation IS NULL, warrantyInformation, NULL FROM p
    UNION ALL SELECT dt, 'shippingInformation', shippingInformation IS NULL, shippingInformation, NULL FROM p
    UNION ALL SELECT dt, 'weight', weight IS NULL OR CAST(weight AS VARCHAR) = 'nan', CAST(weight AS VARCHAR), weight FROM p
    UNION ALL SELECT dt, 'width', width IS NULL OR CAST(width AS VARCHAR) = 'nan', CAST(width AS VARCHAR), width FROM p
    UNION ALL SELECT dt, 'height', height IS NULL OR CAST(height AS VARCHAR) = 'nan', CAST(height AS VARCHAR), height FROM p
    UNION ALL SELECT dt, 'depth', depth IS NULL OR CAST(depth AS VARCHAR) = 'nan', CAST(depth AS VARCHAR), depth FROM p
    UNION ALL SELECT dt, 'created_at', created_at IS NULL, CAST(created_at AS VARCHAR), NULL FROM p
    UNION ALL SELECT dt, 'source', source IS NULL, source, NULL FROM p
    UNION ALL SELECT dt, 'dt', dt IS NULL, dt, NULL FROM p
    UNION ALL SELECT dt, 'is_price_reasonable', is_price_reasonable IS NULL, CAST(is_price_reasonable AS VARCHAR), NULL FROM p
)
SELECT dt, column_name, count(*)::BIGINT AS row_count, count_if(is_null)::BIGINT AS null_count,
       count(DISTINCT k) FILTER (WHERE NOT is_null)::BIGINT AS distinct_count,
       min(v) FILTER (WHERE NOT is_null) AS min_value, max(v) FILTER (WHERE NOT is_null) AS max_value
FROM cells GROUP BY dt, column_name
