-- include: daily_state
, earned AS (
    SELECT c.id, sum(CASE WHEN p.id IS NOT NULL AND isfinite(c.price) AND c.price > 0
                          THEN greatest(p.stock - c.stock, 0) * c.price ELSE 0 END) AS total
    FROM state c LEFT JOIN state p ON p.id = c.id AND CAST(p.dt AS DATE) = CAST(c.dt AS DATE) - 1
    GROUP BY c.id
),
ranked AS (
    SELECT id, round(total, 2) AS revenue, row_number() OVER best AS rank_no,
           sum(round(total, 2)::DECIMAL(38, 2)) OVER best AS so_far, sum(round(total, 2)::DECIMAL(38, 2)) OVER () AS everything
    FROM earned WINDOW best AS (ORDER BY round(total, 2) DESC, id ROWS UNBOUNDED PRECEDING)
)
SELECT id, revenue, rank_no, so_far::DOUBLE / nullif(everything, 0)::DOUBLE AS running_share,
       CASE WHEN everything = 0 THEN 'C'
            WHEN (so_far - revenue::DECIMAL(38, 2))::DOUBLE / everything::DOUBLE < 0.8 THEN 'A'
            WHEN (so_far - revenue::DECIMAL(38, 2))::DOUBLE / everything::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
