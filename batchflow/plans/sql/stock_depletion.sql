-- include: daily_state
SELECT c.dt, c.category, sum(greatest(p.stock - c.stock, 0))::BIGINT AS units_depleted, count(*)::BIGINT AS products
FROM state c JOIN state p ON p.id = c.id AND CAST(p.dt AS DATE) = CAST(c.dt AS DATE) - 1
GROUP BY c.dt, c.category
