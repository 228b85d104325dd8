-- include: daily_state
, ranked AS (
    SELECT dt, category, id, title, rating,
           row_number() OVER (PARTITION BY dt, category ORDER BY rating DESC, id) AS rank_no
    FROM state WHERE rating IS NOT NULL
)
SELECT dt, category, rank_no::INTEGER AS rank_no, id, title, rating FROM ranked WHERE rank_no <= 5
