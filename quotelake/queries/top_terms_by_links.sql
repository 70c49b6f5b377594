, g AS (
  SELECT pair, CAST(date_trunc('month', search_date) AS DATE) AS month, term AS query,
         count(DISTINCT url) AS n_urls
  FROM request_links GROUP BY ALL
)
SELECT pair, month, CAST(rank AS INTEGER) AS rank, query, n_urls FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, month ORDER BY n_urls DESC, query ASC) AS rank FROM g
) WHERE rank <= 5
