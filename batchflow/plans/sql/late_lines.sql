-- include: raw_records
, per_line AS (
    SELECT l.dt, l.is_obj,
           CASE WHEN l.is_obj AND regexp_matches(json_extract_string(l.line, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(json_extract_string(l.line, '$.created_at') AS DATE) END AS created,
           date_diff('day', CAST(l.dt AS DATE), CAST(timezone('UTC', l.landed_at) AS DATE)) AS delay
    FROM lines l
)
SELECT dt, count(*)::BIGINT AS lines, count_if(created < CAST(dt AS DATE))::BIGINT AS late_records,
       count_if(delay > 0)::BIGINT AS late_landed, greatest(coalesce(max(delay), 0), 0)::INTEGER AS max_delay_days
FROM per_line GROUP BY dt
