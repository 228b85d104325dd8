-- include: raw_records
, counts AS (SELECT dt, id, count(*)::BIGINT AS records FROM typed WHERE id IS NOT NULL GROUP BY dt, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY records DESC, id) AS rank_no FROM counts)
SELECT dt, rank_no::INTEGER AS rank_no, id, records FROM ranked WHERE rank_no <= 10
