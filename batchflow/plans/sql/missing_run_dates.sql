-- Every calendar day of the covered span and the zones holding it.
WITH api AS (SELECT DISTINCT CAST(run_date AS DATE) AS d FROM api_responses),
rawz AS (SELECT DISTINCT CAST(dt AS DATE) AS d FROM raw_product_lines),
proc AS (SELECT DISTINCT CAST(dt AS DATE) AS d FROM processed_products),
wh AS (SELECT DISTINCT CAST(dt AS DATE) AS d FROM warehouse_products),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM api UNION ALL SELECT d FROM rawz
         UNION ALL SELECT d FROM proc UNION ALL SELECT d FROM wh)),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_day FROM span),
copies AS (SELECT CAST(dt AS DATE) AS d, max(n)::BIGINT AS c
           FROM (SELECT dt, id, count(*) AS n FROM warehouse_products GROUP BY dt, id) GROUP BY dt)
SELECT calendar_day,
       calendar_day IN (SELECT d FROM api) AS in_api, calendar_day IN (SELECT d FROM rawz) AS in_raw,
       calendar_day IN (SELECT d FROM proc) AS in_processed, calendar_day IN (SELECT d FROM wh) AS in_warehouse,
       (SELECT c FROM copies WHERE d = calendar_day) AS warehouse_copies
FROM cal
