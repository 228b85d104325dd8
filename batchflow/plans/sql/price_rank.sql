-- include: daily_state
SELECT dt, id, category, price,
       CAST(percent_rank() OVER (PARTITION BY dt, category ORDER BY price) AS DOUBLE) AS price_rank
FROM state WHERE NOT (CAST(price AS VARCHAR) = 'nan')
