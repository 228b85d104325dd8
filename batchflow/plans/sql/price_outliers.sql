-- Nearest-rank quartiles per date and category; rows beyond 1.5 IQR.
WITH rows AS (SELECT DISTINCT * FROM warehouse_products WHERE id IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')),
ranked AS (SELECT dt, category, price, row_number() OVER (PARTITION BY dt, category ORDER BY price) AS r,
                  count(*) OVER (PARTITION BY dt, category) AS n FROM rows),
quart AS (SELECT dt, category, min(price) FILTER (WHERE r >= ceil(0.25 * n)) AS q1,
                 min(price) FILTER (WHERE r >= ceil(0.75 * n)) AS q3 FROM ranked GROUP BY dt, category)
SELECT r.dt, r.id, r.category, r.price, q.q1, q.q3
FROM rows r JOIN quart q USING (dt, category)
WHERE r.price < q.q1 - 1.5 * (q.q3 - q.q1) OR r.price > q.q3 + 1.5 * (q.q3 - q.q1)
