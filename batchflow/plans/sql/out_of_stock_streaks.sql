-- include: daily_state
, zero AS (
    SELECT id, CAST(dt AS DATE) AS day,
           CAST(dt AS DATE) - CAST(row_number() OVER (PARTITION BY id ORDER BY dt) AS INTEGER) AS grp
    FROM state WHERE stock = 0
)
SELECT id, min(day) AS start_day, max(day) AS end_day, (date_diff('day', min(day), max(day)) + 1)::INTEGER AS days
FROM zero GROUP BY id, grp
