SELECT pair, term AS query, list(url ORDER BY search_date, page, pos) AS urls,
       count(*) AS n_urls, count(DISTINCT url) AS n_distinct
FROM request_links GROUP BY pair, term
