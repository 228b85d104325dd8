-- include: latest_pages
, runs AS (SELECT run_date, bool_and(good) AS ok FROM pages GROUP BY run_date),
best AS (SELECT max(run_date) AS run_date FROM runs WHERE ok),
items AS (
    SELECT unnest(CAST(json_extract(p.body, '$.products') AS JSON[])) AS item
    FROM pages p JOIN best b ON p.run_date = b.run_date
    WHERE p.good AND json_type(p.body, '$.products') = 'ARRAY'
),
api AS (
    SELECT DISTINCT CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(t) AS BIGINT)
                         ELSE TRY_CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS id
    FROM (SELECT json_extract_string(item, '$.id') AS t FROM items)
),
cat AS (SELECT DISTINCT id FROM warehouse_products WHERE id IS NOT NULL)
SELECT coalesce(a.id, c.id) AS id,
       CASE WHEN a.id IS NOT NULL AND c.id IS NOT NULL THEN 'both' WHEN a.id IS NOT NULL THEN 'api_only'
            ELSE 'catalog_only' END AS status,
       (SELECT run_date FROM best) AS run_date
FROM (SELECT id FROM api WHERE id IS NOT NULL) a FULL OUTER JOIN cat c ON a.id = c.id
WHERE (SELECT run_date FROM best) IS NOT NULL
