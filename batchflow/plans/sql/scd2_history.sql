-- include: daily_state
, marks AS (
    SELECT id, dt, title, category, brand, price,
           CASE WHEN lag(dt) OVER w IS NULL
                  OR title IS DISTINCT FROM lag(title) OVER w OR category IS DISTINCT FROM lag(category) OVER w
                  OR brand IS DISTINCT FROM lag(brand) OVER w
                  OR (price IS DISTINCT FROM lag(price) OVER w AND NOT ((CAST(price AS VARCHAR) = 'nan') AND (CAST(lag(price) OVER w AS VARCHAR) = 'nan')))
                THEN 1 ELSE 0 END AS is_new
    FROM state WINDOW w AS (PARTITION BY id ORDER BY dt)
), versions AS (
    SELECT *, sum(is_new) OVER (PARTITION BY id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS version FROM marks
), firsts AS (SELECT * FROM versions WHERE is_new = 1)
SELECT id, version::INTEGER AS version, CAST(dt AS DATE) AS valid_from,
       lead(CAST(dt AS DATE)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       title, category, brand, price,
       lead(dt) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM firsts
