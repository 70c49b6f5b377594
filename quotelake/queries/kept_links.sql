-- Links kept by the pagination rule, with their publisher domains (``klinks``).
, dplan AS (
  SELECT spec_id, pair, day AS search_date, CAST(k - 1 AS INTEGER) AS term_idx, terms[k] AS query, pages
  FROM days, unnest(generate_series(1, len(terms))) AS t(k)
), dreqs AS (
  SELECT spec_id, pair, search_date, term_idx, query, CAST(p AS INTEGER) AS page
  FROM dplan, unnest(generate_series(1, pages)) AS u(p)
), dn AS (
  SELECT pair, term, search_date, page, count(*) AS n_links FROM request_links GROUP BY ALL
), dkept AS (
  SELECT * FROM (
    SELECT r.*, r.page = 1 OR max(CASE WHEN r.page = 1 THEN coalesce(dn.n_links, 0) ELSE 0 END) OVER (
             PARTITION BY r.spec_id, r.search_date ORDER BY r.term_idx
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 AS kept
    FROM dreqs r LEFT JOIN dn ON dn.pair = r.pair AND dn.term = r.query
                             AND dn.search_date = r.search_date AND dn.page = r.page
  ) WHERE kept
), klinks AS (
  SELECT k.pair, k.term_idx, k.query, k.search_date, k.page, CAST(l.pos AS INTEGER) AS pos, l.url, d.domain
  FROM dkept k
  JOIN request_links l ON l.pair = k.pair AND l.term = k.query AND l.search_date = k.search_date AND l.page = k.page
  JOIN ldom d ON d.url = l.url
)
