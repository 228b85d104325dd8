-- include: raw_records
SELECT dt, id, min_by(line_id, arrival_rank) AS first_line_id, count(*)::BIGINT AS copies
FROM typed GROUP BY dt, id
