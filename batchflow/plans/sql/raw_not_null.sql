-- include: raw_records
SELECT dt, count(*)::BIGINT AS element_count, count_if(id IS NULL)::BIGINT AS missing_count,
       count_if(id IS NULL)::BIGINT AS unexpected_count, count_if(id IS NULL) = 0 AS success
FROM typed GROUP BY dt
