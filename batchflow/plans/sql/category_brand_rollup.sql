-- Rollup by date, category and brand over distinct warehouse rows; no grand total.
WITH rows AS (SELECT DISTINCT * FROM warehouse_products)
SELECT dt,
       CASE grouping(dt, category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'date' END
           AS grouping_level,
       category, brand, count(*)::BIGINT AS row_count, avg(price) FILTER (WHERE NOT (CAST(price AS VARCHAR) = 'nan')) AS avg_price,
       sum(stock)::BIGINT AS total_stock
FROM rows GROUP BY ROLLUP (dt, category, brand)
HAVING grouping(dt) = 0
