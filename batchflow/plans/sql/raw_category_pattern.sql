-- include: raw_records
SELECT dt, count(*)::BIGINT AS element_count, count_if(category_raw IS NULL)::BIGINT AS missing_count,
       count_if(category_raw IS NOT NULL AND NOT regexp_matches(category_raw, '^[A-Za-z0-9_\- ]+\n?$'))::BIGINT
           AS unexpected_count,
       count_if(category_raw IS NOT NULL AND NOT regexp_matches(category_raw, '^[A-Za-z0-9_\- ]+\n?$')) = 0
           AS success
FROM typed GROUP BY dt
