-- Processed dates against the warehouse, rows compared as multisets on all 18 columns.
WITH p AS (SELECT dt, to_json(struct_pack(*COLUMNS(*))) AS k, count(*) AS n FROM processed_products GROUP BY ALL),
w AS (SELECT dt, to_json(struct_pack(*COLUMNS(*))) AS k, count(*) AS n FROM warehouse_products GROUP BY ALL),
j AS (SELECT coalesce(p.dt, w.dt) AS dt, coalesce(p.n, 0) AS pn, coalesce(w.n, 0) AS wn
      FROM p FULL OUTER JOIN w ON p.dt = w.dt AND p.k = w.k),
per AS (SELECT dt, sum(pn)::BIGINT AS processed_rows, sum(wn)::BIGINT AS warehouse_rows,
               count_if(wn > 0)::BIGINT AS warehouse_distinct, bool_and(pn = wn) AS same,
               bool_and((pn > 0) = (wn > 0)) AS same_set FROM j GROUP BY dt)
SELECT dt, processed_rows, warehouse_rows, warehouse_distinct,
       CASE WHEN processed_rows = 0 THEN 'warehouse_only' WHEN warehouse_rows = 0 THEN 'not_loaded'
            WHEN same THEN 'match' WHEN same_set THEN 'duplicated' ELSE 'differs' END AS status
FROM per
