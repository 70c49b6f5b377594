-- First run: links with the usable articles of fetches before the cutoff (2024-01-01 UTC);
-- retry: the links the first run did not keep, with the usable articles of all fetches.
, good_first AS (
  SELECT * FROM (
    SELECT url, fetch_id, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM article_pages
    WHERE status = 200 AND html IS NOT NULL AND html <> '' AND fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  ) WHERE rn = 1
), usable_first AS (
  SELECT g.url, pd.w.ts AS publish_date
  FROM good_first g JOIN pub_parsed pd ON pd.fetch_id = g.fetch_id
  WHERE regexp_matches(g.html, '(?i)<(?:html|body)\b') AND pd.w.ts IS NOT NULL
), first_run AS (
  SELECT l.pair, l.search_date, l.query, l.page, l.pos, l.url, u.publish_date
  FROM klinks l JOIN usable_first u ON u.url = l.url
), retry AS (
  SELECT l.pair, l.search_date, l.query, l.url, u.publish_date
  FROM klinks l JOIN usable u ON u.url = l.url
  WHERE NOT EXISTS (SELECT 1 FROM first_run f WHERE f.pair = l.pair AND f.query = l.query
                    AND f.search_date = l.search_date AND f.page = l.page AND f.pos = l.pos)
)
SELECT pair, search_date, query, url, publish_date, 'first' AS run FROM first_run
UNION ALL
SELECT pair, search_date, query, url, publish_date, 'retry' AS run FROM retry
