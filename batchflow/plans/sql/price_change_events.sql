-- include: daily_state
, steps AS (
    SELECT id, dt, price, lag(dt) OVER (PARTITION BY id ORDER BY dt) AS prev_dt,
           lag(price) OVER (PARTITION BY id ORDER BY dt) AS old_price
    FROM state
)
SELECT id, dt, prev_dt, old_price, price AS new_price,
       CASE WHEN old_price <> 0 AND NOT (CAST(old_price AS VARCHAR) = 'nan') AND NOT (CAST(price AS VARCHAR) = 'nan')
            THEN (price - old_price) / old_price * 100 END AS pct_change
FROM steps
WHERE prev_dt IS NOT NULL AND price IS DISTINCT FROM old_price
  AND NOT ((CAST(price AS VARCHAR) = 'nan') AND (CAST(old_price AS VARCHAR) = 'nan'))
