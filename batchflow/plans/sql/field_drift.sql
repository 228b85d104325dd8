-- include: latest_pages
, items AS (
    SELECT run_date, unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS item
    FROM pages WHERE good AND json_type(body, '$.products') = 'ARRAY'
), totals AS (SELECT run_date, count(*) AS n FROM items GROUP BY run_date),
keys AS (SELECT run_date, unnest(json_keys(item)) AS field FROM items WHERE json_type(item) = 'OBJECT')
SELECT k.run_date, k.field, count(*)::BIGINT AS products, CAST(count(*) AS DOUBLE) / any_value(t.n) AS share
FROM keys k JOIN totals t USING (run_date) GROUP BY k.run_date, k.field
