-- include: daily_state
, tags AS (SELECT DISTINCT id, unnest(tags) AS tag FROM current)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS products
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL
GROUP BY a.tag, b.tag
