-- include: latest_pages
, tries AS (SELECT run_date, page_offset, count(*) AS n FROM api_responses GROUP BY run_date, page_offset),
totals AS (
    SELECT run_date, count(*)::BIGINT AS attempts, count_if(NOT http_status BETWEEN 200 AND 299)::BIGINT AS failed_attempts,
           timezone('UTC', min(fetched_at)) AS first_fetch, timezone('UTC', max(fetched_at)) AS last_fetch
    FROM api_responses GROUP BY run_date
)
SELECT t.run_date, t.attempts, (SELECT count(*) FROM tries r WHERE r.run_date = t.run_date)::BIGINT AS pages,
       t.failed_attempts,
       (SELECT count(*) FROM tries r WHERE r.run_date = t.run_date AND r.n > 1)::BIGINT AS retried_pages,
       count_if(NOT p.good)::BIGINT AS bad_pages, count_if(p.good AND p.items = 0)::BIGINT AS empty_pages,
       coalesce(sum(p.items) FILTER (WHERE p.good), 0)::BIGINT AS products,
       t.first_fetch, t.last_fetch, count_if(NOT p.good) = 0 AS run_ok
FROM totals t JOIN pages p USING (run_date)
GROUP BY t.run_date, t.attempts, t.failed_attempts, t.first_fetch, t.last_fetch
