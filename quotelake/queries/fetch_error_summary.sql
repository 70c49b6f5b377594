, f AS (
  SELECT d.domain, a.url, a.elapsed_ms,
         CASE WHEN a.status IS NULL THEN 'network'
              WHEN a.status = 200 AND a.html IS NOT NULL AND a.html <> ''
                   AND coalesce(contains(lower(a.content_type), 'html'), true) THEN 'ok'
              WHEN a.status BETWEEN 200 AND 299 THEN 'empty'
              WHEN a.status = 429 THEN 'throttled'
              WHEN a.status BETWEEN 400 AND 499 THEN 'client'
              WHEN a.status BETWEEN 500 AND 599 THEN 'server'
              ELSE 'other' END AS outcome
  FROM article_pages a JOIN domains d ON d.url = a.url
)
SELECT domain, outcome, count(*) AS n, count(DISTINCT url) AS n_urls, avg(elapsed_ms) AS avg_ms
FROM f GROUP BY domain, outcome
