-- Stored table: records from fetches before the cutoff (2024-01-01 UTC); update: records from all
-- fetches. Every key of the update replaces or adds its row; other stored rows stay.
, up_good AS (
  SELECT url, fetch_id, html, fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS early,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn_all,
         row_number() OVER (PARTITION BY url, fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn_side
  FROM article_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
), up_usable AS (
  SELECT g.url, g.fetch_id, g.rn_all = 1 AS is_latest, g.early AND g.rn_side = 1 AS is_latest_early,
         pd.w.ts AS publish_date
  FROM up_good g JOIN pub_parsed pd ON pd.fetch_id = g.fetch_id
  WHERE regexp_matches(g.html, '(?i)<(?:html|body)\b') AND pd.w.ts IS NOT NULL
), up_existing AS (
  SELECT DISTINCT l.pair, l.query, l.search_date, CAST(l.page AS INTEGER) AS page, CAST(l.pos AS INTEGER) AS pos,
         l.url, u.publish_date, t.title
  FROM klinks l
  JOIN (SELECT * FROM up_usable WHERE is_latest_early) u ON u.url = l.url
  JOIN titles t ON t.fetch_id = u.fetch_id
), up_update AS (
  SELECT DISTINCT l.pair, l.query, l.search_date, CAST(l.page AS INTEGER) AS page, CAST(l.pos AS INTEGER) AS pos,
         l.url, u.publish_date, t.title
  FROM klinks l
  JOIN (SELECT * FROM up_usable WHERE is_latest) u ON u.url = l.url
  JOIN titles t ON t.fetch_id = u.fetch_id
)
SELECT * FROM up_update
UNION ALL
SELECT * FROM up_existing e
WHERE NOT EXISTS (SELECT 1 FROM up_update x WHERE x.pair = e.pair AND x.query = e.query
                  AND x.search_date = e.search_date AND x.page = e.page AND x.pos = e.pos)
