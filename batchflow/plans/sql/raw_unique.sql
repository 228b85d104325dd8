-- include: raw_records
, per_id AS (SELECT dt, id, count(*) AS n FROM typed WHERE id IS NOT NULL GROUP BY dt, id)
SELECT t.dt, t.element_count, t.missing_count, coalesce(u.unexpected, 0)::BIGINT AS unexpected_count,
       coalesce(u.unexpected, 0) = 0 AS success
FROM (SELECT dt, count(*)::BIGINT AS element_count, count_if(id IS NULL)::BIGINT AS missing_count
      FROM typed GROUP BY dt) t
LEFT JOIN (SELECT dt, sum(n) FILTER (WHERE n > 1) AS unexpected FROM per_id GROUP BY dt) u USING (dt)
