-- Usable articles (``usable``): per URL its latest status-200 fetch with a body, kept when the page
-- has an html or body element and a publication instant (``pub_parsed`` from publish_dates.sql).
, good AS (
  SELECT * FROM (
    SELECT url, fetch_id, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM article_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
  ) WHERE rn = 1
), usable AS (
  SELECT g.url, pd.w.ts AS publish_date
  FROM good g JOIN pub_parsed pd ON pd.fetch_id = g.fetch_id
  WHERE regexp_matches(g.html, '(?i)<(?:html|body)\b') AND pd.w.ts IS NOT NULL
)
