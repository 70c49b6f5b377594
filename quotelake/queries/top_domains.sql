, g AS (
  SELECT k.pair, CAST(date_trunc('month', k.search_date) AS DATE) AS month, k.domain,
         count(*) AS n_articles, count(DISTINCT k.url) AS n_urls
  FROM klinks k JOIN usable u ON u.url = k.url GROUP BY ALL
)
SELECT pair, month, CAST(rank AS INTEGER) AS rank, domain, n_articles, n_urls FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, month ORDER BY n_articles DESC, domain ASC) AS rank FROM g
) WHERE rank <= 10
