-- include: daily_state
, last AS (SELECT id, arg_max(category, dt) AS category, CAST(arg_max(COALESCE(CAST(price AS VARCHAR), 'none'), dt) AS VARCHAR) AS price_text FROM state GROUP BY id)
, moved AS (
    SELECT s.id, max(s.dt) AS moved_dt FROM state s JOIN last l ON s.id = l.id
    WHERE COALESCE(CAST(s.price AS VARCHAR), 'none') <> l.price_text GROUP BY s.id)
, run AS (
    SELECT s.id, any_value(s.price) AS price, min(CAST(s.dt AS DATE)) AS unchanged_since, count(*) AS snapshots
    FROM state s LEFT JOIN moved m ON s.id = m.id WHERE m.moved_dt IS NULL OR s.dt > m.moved_dt GROUP BY s.id)
, products AS (
    SELECT r.*, l.category, count(*) FILTER (snapshots >= 7) OVER (PARTITION BY l.category) AS category_stale,
           count(*) OVER (PARTITION BY l.category) AS category_products
    FROM run r JOIN last l ON r.id = l.id)
SELECT id, category, price, unchanged_since, snapshots, category_stale, category_products FROM products WHERE snapshots >= 7
