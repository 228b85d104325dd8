-- The latest attempt of every API page, and whether it is good (2xx and a JSON object body).
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, page_offset
                                     ORDER BY fetched_at DESC, response_id DESC) AS attempt_rank
        FROM api_responses)
    WHERE attempt_rank = 1
),
checked AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS jbody FROM latest
),
objects AS (
    SELECT * EXCLUDE (jbody), coalesce(json_type(jbody) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(jbody) = 'OBJECT' THEN jbody END AS body
    FROM checked
),
pages AS (
    SELECT *, http_status BETWEEN 200 AND 299 AND is_obj AS good,
           CASE WHEN is_obj AND json_type(body, '$.products') = 'ARRAY'
                THEN json_array_length(body, '$.products') ELSE 0 END AS items
    FROM objects
)
