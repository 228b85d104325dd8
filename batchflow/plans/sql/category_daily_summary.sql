-- Per date and category over distinct warehouse rows.
WITH rows AS (SELECT DISTINCT * FROM warehouse_products)
SELECT dt, category, count(DISTINCT id)::BIGINT AS products, count(*)::BIGINT AS row_count,
       avg(price) FILTER (WHERE NOT (CAST(price AS VARCHAR) = 'nan')) AS avg_price,
       min(price) FILTER (WHERE NOT (CAST(price AS VARCHAR) = 'nan')) AS min_price,
       max(price) FILTER (WHERE NOT (CAST(price AS VARCHAR) = 'nan')) AS max_price,
       avg(rating) AS avg_rating, sum(stock)::BIGINT AS total_stock, count_if(stock = 0)::BIGINT AS out_of_stock
FROM rows GROUP BY dt, category
