, plan AS (
  SELECT spec_id, pair, day AS search_date, CAST(k - 1 AS INTEGER) AS term_idx, terms[k] AS query, pages
  FROM days, unnest(generate_series(1, len(terms))) AS t(k)
), reqs AS (
  SELECT spec_id, pair, search_date, term_idx, query, CAST(p AS INTEGER) AS page
  FROM plan, unnest(generate_series(1, pages)) AS u(p)
), n AS (
  SELECT pair, term, search_date, page, count(*) AS n_links FROM request_links GROUP BY ALL
), r AS (
  SELECT reqs.*, coalesce(n.n_links, 0) AS n_links
  FROM reqs LEFT JOIN n ON reqs.pair = n.pair AND reqs.query = n.term
                       AND reqs.search_date = n.search_date AND reqs.page = n.page
)
SELECT pair, search_date, term_idx, page, CAST(n_links AS INTEGER) AS n_links,
       page = 1 OR max(CASE WHEN page = 1 THEN n_links ELSE 0 END) OVER (
         PARTITION BY spec_id, search_date ORDER BY term_idx RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 AS kept
FROM r
