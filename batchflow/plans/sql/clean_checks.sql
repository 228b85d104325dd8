-- include: raw_records
, base AS (
    SELECT dt, count(*)::BIGINT AS n, count_if(id IS NULL)::BIGINT AS miss_id,
           count_if(price IS NULL OR (CAST(price AS VARCHAR) = 'nan'))::BIGINT AS miss_price,
           count_if(NOT (price IS NULL OR (CAST(price AS VARCHAR) = 'nan')) AND NOT price BETWEEN 0 AND 1000000)::BIGINT AS bad_price,
           count_if(category IS NULL)::BIGINT AS miss_cat,
           count_if(category IS NOT NULL AND NOT regexp_matches(category, '^[A-Za-z0-9_\- ]+\n?$'))::BIGINT AS bad_cat
    FROM clean GROUP BY dt
), dup AS (
    SELECT dt, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup
    FROM (SELECT dt, id, count(*) AS n FROM clean WHERE id IS NOT NULL GROUP BY dt, id) GROUP BY dt
)
SELECT dt, 'not_null' AS check_name, 'id' AS column_name, n AS element_count, miss_id AS missing_count,
       miss_id AS unexpected_count, miss_id = 0 AS success FROM base
UNION ALL
SELECT b.dt, 'unique', 'id', n, miss_id, coalesce(d.dup, 0), coalesce(d.dup, 0) = 0 FROM base b LEFT JOIN dup d USING (dt)
UNION ALL
SELECT dt, 'row_count', NULL, n, NULL::BIGINT, NULL::BIGINT, n BETWEEN 1 AND 1000000 FROM base
UNION ALL
SELECT dt, 'between', 'price', n, miss_price, bad_price, bad_price = 0 FROM base
UNION ALL
SELECT dt, 'regex', 'category', n, miss_cat, bad_cat, bad_cat = 0 FROM base
