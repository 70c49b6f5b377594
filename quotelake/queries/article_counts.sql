, cdays AS (SELECT DISTINCT pair, day FROM days),
per_day AS (
  SELECT k.pair, k.search_date, count(*) AS n_links, count(u.url) AS n_articles, count(DISTINCT u.url) AS n_urls
  FROM klinks k LEFT JOIN usable u ON u.url = k.url
  GROUP BY k.pair, k.search_date
)
SELECT d.pair, d.day AS search_date, coalesce(p.n_links, 0) AS n_links, coalesce(p.n_articles, 0) AS n_articles,
       coalesce(p.n_urls, 0) AS n_distinct_urls
FROM cdays d LEFT JOIN per_day p ON p.pair = d.pair AND p.search_date = d.day
