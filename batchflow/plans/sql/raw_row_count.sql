-- include: raw_records
SELECT dt, count(*)::BIGINT AS element_count, count(*) BETWEEN 1 AND 1000000 AS success
FROM typed GROUP BY dt
