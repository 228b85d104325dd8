-- include: daily_state
, steps AS (SELECT dt, category, price, lag(price) OVER (PARTITION BY id ORDER BY dt) AS before FROM state)
, ratios AS (
    SELECT dt, category, CASE WHEN price > 0 AND before > 0 AND CAST(price AS VARCHAR) NOT IN ('nan', 'inf')
                               AND CAST(before AS VARCHAR) NOT IN ('nan', 'inf') THEN ln(price / before) END AS step
    FROM steps)
, links AS (SELECT dt, category, count(step) AS matched, COALESCE(avg(step), 0) AS step FROM ratios GROUP BY dt, category)
SELECT dt, category, matched, exp(step) AS link, 100 * exp(sum(step) OVER (PARTITION BY category ORDER BY dt)) AS price_index
FROM links
