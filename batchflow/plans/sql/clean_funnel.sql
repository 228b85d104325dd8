-- include: raw_records
, counts AS (
    SELECT dt, count(*) AS lines, count_if(is_blank) AS blank_lines,
           count_if(NOT is_blank AND NOT is_obj) AS malformed_lines
    FROM lines GROUP BY dt
), groups AS (
    SELECT dt, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS id_groups FROM typed GROUP BY dt
), kept AS (
    SELECT dt, count(*) AS kept_rows, count_if(brand_raw IS NULL) AS unknown_brand,
           count_if(category_raw IS NULL) AS misc_category
    FROM typed WHERE arrival_rank = 1 AND price >= 0 AND stock >= 0 GROUP BY dt
)
SELECT dt, lines::BIGINT AS lines, blank_lines::BIGINT AS blank_lines, malformed_lines::BIGINT AS malformed_lines,
       coalesce(id_groups, 0)::BIGINT AS id_groups, coalesce(kept_rows, 0)::BIGINT AS kept_rows,
       coalesce(unknown_brand, 0)::BIGINT AS unknown_brand, coalesce(misc_category, 0)::BIGINT AS misc_category
FROM counts LEFT JOIN groups USING (dt) LEFT JOIN kept USING (dt)
