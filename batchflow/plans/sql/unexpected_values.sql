-- Per processed date and failing check: each distinct offending value and its rows.
SELECT dt, 'not_null' AS check_name, NULL::VARCHAR AS bad_value, count(*)::BIGINT AS value_rows
FROM processed_products WHERE id IS NULL GROUP BY dt
UNION ALL
SELECT dt, 'unique', CAST(id AS VARCHAR), count(*)::BIGINT
FROM processed_products WHERE id IS NOT NULL GROUP BY dt, id HAVING count(*) > 1
UNION ALL
SELECT dt, 'between', printf('%.2f', price), count(*)::BIGINT
FROM processed_products WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan') AND NOT price BETWEEN 0 AND 1000000
GROUP BY dt, printf('%.2f', price)
UNION ALL
SELECT dt, 'regex', category, count(*)::BIGINT
FROM processed_products WHERE category IS NOT NULL AND NOT regexp_matches(category, '^[A-Za-z0-9_\- ]+\n?$')
GROUP BY dt, category
